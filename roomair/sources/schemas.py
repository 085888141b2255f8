"""Declared schemas of every input table and of the sensor payload.

Nothing is inferred: each source is read with the schema below, so a renamed
or retyped column fails loudly at the scan instead of silently changing a
result.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, NTZ, BIN = T.TimestampType(), T.TimestampNTZType(), T.BinaryType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEVICES = _schema(("dev_eui", S), ("app_id", S), ("room", S), ("kind", S), ("model", S),
                  ("station_id", L), ("installed_ts", TS), ("label", S))

UPLINKS = _schema(("msg_id", L), ("arrival_ts", TS), ("topic", S), ("payload", BIN))

STORED_READINGS = _schema(("reading_id", L), ("timestamp", NTZ), ("co2_values", D),
                          ("temperature", D), ("humidity", D), ("classroom_number", S))

CO2_EXPORT = _schema(("time", S), ("dev_eui", S), ("co2", D), ("temperature", D),
                     ("humidity", D), ("export_file", S))

TEMP_EXPORT = _schema(("time", S), ("dev_eui", S), ("temperature", D), ("export_file", S))

WIDE_EXPORT = _schema(("time", NTZ), ("module", S), ("temperature", D), ("co2", D),
                      ("tvoc", D), ("humidity", D), ("outdoor_temperature", D))

WEATHER = _schema(("stations_id", L), ("mess_datum", S), ("qn_9", I), ("tt_tu", D),
                  ("rf_tu", D), ("eor", S))

PREDICTION_LOG = _schema(("prediction_id", S), ("room", S), ("created_ts", TS),
                         ("open_class", I), ("duration_min", D), ("model_version", S),
                         ("co2", D), ("temperature", D), ("humidity", D), ("tvoc", D),
                         ("ambient_temp", D))

ADVICE_CLICKS = _schema(("click_id", L), ("room", S), ("clicked_ts", TS))

FEEDBACK_ANSWERS = _schema(("answer_id", L), ("room", S), ("answered_ts", TS),
                           ("accurate_prediction", I))

PREDICTION_CLEARS = _schema(("clear_id", L), ("room", S), ("cleared_ts", TS))

TABLES = {
    "devices": DEVICES,
    "uplinks": UPLINKS,
    "stored_readings": STORED_READINGS,
    "co2_export": CO2_EXPORT,
    "temp_export": TEMP_EXPORT,
    "wide_export": WIDE_EXPORT,
    "weather": WEATHER,
    "prediction_log": PREDICTION_LOG,
    "advice_clicks": ADVICE_CLICKS,
    "feedback_answers": FEEDBACK_ANSWERS,
    "prediction_clears": PREDICTION_CLEARS,
}

#: JSON payload of a sensor uplink.  ``time``, ``fCnt`` and ``object`` keep their JSON types, so
#: an odd value (a quoted number, a list, NaN) nulls only what it stands for
#: instead of marking the whole message malformed.
PAYLOAD = T.StructType([
    T.StructField("deduplicationId", S),
    T.StructField("time", T.VariantType()),
    T.StructField("fCnt", T.VariantType()),
    T.StructField("object", T.VariantType()),
])
