"""Plain-Python versions of the jobs, written straight from their definitions.

They loop over rows one at a time and are only meant for small test tables;
the Spark jobs are compared with them.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

BERLIN = ZoneInfo("Europe/Berlin")
UTC = dt.timezone.utc
METRICS = ("co2", "temperature", "humidity", "tvoc", "ambient_temp")
KIND_METRICS = {"climate": ("co2", "temperature", "humidity"), "tvoc": ("tvoc",),
                "outdoor": ("ambient_temp",)}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$")


def as_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text.strip()):
        return None
    t = text.strip().replace("Z", "+00:00")
    m = re.match(r"^(.*?)(\.\d+)?([+-]\d{2}:?\d{2}|[+-]\d{2})$", t)
    base, frac, off = m.group(1), m.group(2) or "", m.group(3)
    if len(base) == 16:
        base += ":00"
    frac = (frac + "000000")[:7] if frac else ""
    if len(off) == 3:
        off += ":00"
    elif ":" not in off:
        off = off[:3] + ":" + off[3:]
    try:
        return dt.datetime.fromisoformat(base.replace(" ", "T") + frac + off).astimezone(UTC)
    except ValueError:
        return None


def berlin_minute(instant):
    if instant is None:
        return None
    return instant.astimezone(BERLIN).replace(tzinfo=None, second=0, microsecond=0)


def number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def decode(row):
    topic, payload = row["topic"], row["payload"]
    m = re.search(r"(?:^|/)device/([^/]*)", topic)
    out = {"msg_id": row["msg_id"], "dev_eui": m.group(1) if m else None,
           "event_type": topic.split("/")[-1], "json_ok": False, "dedup_id": None,
           "time_text": None, **{k: None for k in METRICS}}
    try:
        obj = json.loads(bytes(payload).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out
    out["json_ok"] = True
    out["dedup_id"] = obj.get("deduplicationId") if isinstance(obj.get("deduplicationId"), str) else None
    out["time_text"] = obj.get("time") if isinstance(obj.get("time"), str) else None
    o = obj.get("object")
    if isinstance(o, dict):
        for k in METRICS:
            out[k] = number(o.get(k))
    return out


def readings(uplinks, devices):
    devs = {d["dev_eui"]: d for d in devices if d["room"] is not None}
    out = []
    for u in uplinks:
        if not u["topic"].endswith("/event/up"):
            continue
        d = decode(u)
        dev = devs.get(d["dev_eui"])
        if dev is None or not d["json_ok"]:
            continue
        ts = parse_instant(d["time_text"])
        if ts is None:
            continue
        kind = dev["kind"].strip().lower()
        r = {"msg_id": u["msg_id"], "dev_eui": d["dev_eui"], "room": dev["room"], "kind": kind,
             "event_ts": ts, "local_minute": berlin_minute(ts), "arrival_ts": as_utc(u["arrival_ts"])}
        for m in METRICS:
            r[m] = round(d[m], 2) if (m in KIND_METRICS.get(kind, ()) and d[m] is not None) else None
        out.append(r)
    return out


def tick_features(reads):
    groups = defaultdict(list)
    for r in reads:
        hour = r["event_ts"].replace(minute=0, second=0, microsecond=0)
        off = (r["event_ts"] - hour).total_seconds() / 60
        for k in range(1, 7):
            if off < 10 * k:
                groups[(r["room"], hour + dt.timedelta(minutes=10 * k))].append(r)
    out = {}
    for key, rows in groups.items():
        climate = [r for r in rows if r["kind"] == "climate"]
        if not climate:
            continue
        means = {}
        for m in METRICS:
            vals = [r[m] for r in rows if r[m] is not None]
            means[m] = sum(vals) / len(vals) if vals else None
        secs = [int((r["local_minute"] - dt.datetime(1970, 1, 1)).total_seconds()) for r in climate]
        fts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sum(secs) // len(secs))
        out[key] = {
            "n_readings": len(rows),
            "co2": means["co2"] if means["co2"] is not None else 0.0,
            "temperature": means["temperature"] if means["temperature"] is not None else 0.0,
            "humidity": means["humidity"] if means["humidity"] is not None else 0.0,
            "tvoc": means["tvoc"] if means["tvoc"] is not None else 100.0,
            "ambient_temp": (means["ambient_temp"] if means["ambient_temp"] is not None
                             else means["temperature"] if means["temperature"] is not None else 0.0),
            "feature_ts": fts, "hour": fts.hour, "day_of_week": fts.weekday(), "month": fts.month,
        }
    return out


def align(reads):
    groups = defaultdict(list)
    for r in reads:
        groups[(r["room"], r["local_minute"])].append(r)
    out = {}
    for key, rows in groups.items():
        rows = sorted(rows, key=lambda r: (r["event_ts"], r["msg_id"]))
        out[key] = {m: next((r[m] for r in reversed(rows) if r[m] is not None), None) for m in METRICS}
    return out


def hourly_filled(aligned):
    by_hour = defaultdict(list)
    for (room, minute), vals in aligned.items():
        by_hour[(room, minute.replace(minute=0))].append((minute, vals))
    out = {}
    for key, pts in by_hour.items():
        pts.sort(key=lambda p: p[0])
        last = {m: None for m in METRICS}
        series = []
        for minute, vals in pts:
            for m in METRICS:
                if vals[m] is not None:
                    last[m] = vals[m]
            series.append((minute, dict(last)))
        out[key] = series
    return out


def inherit(reads):
    out = {}
    by_room = defaultdict(list)
    for r in reads:
        by_room[r["room"]].append(r)
    for rows in by_room.values():
        rows.sort(key=lambda r: (r["arrival_ts"], r["msg_id"]))
        last = None
        for r in rows:
            if r["kind"] == "climate":
                last = r["local_minute"]
            out[r["msg_id"]] = last
    return out


def key(room):
    return room.strip().upper() if room is not None else None


def active_periods(log, clears):
    seen, preds = set(), []
    for p in log:
        if p["prediction_id"] not in seen:
            seen.add(p["prediction_id"])
            preds.append(dict(p, created_ts=as_utc(p["created_ts"])))
    by_room = defaultdict(list)
    for p in preds:
        by_room[key(p["room"])].append(p)
    clr = defaultdict(list)
    for c in clears:
        if c["room"] is not None:
            clr[key(c["room"])].append(as_utc(c["cleared_ts"]))
    out = {}
    for room, ps in by_room.items():
        ps.sort(key=lambda p: (p["created_ts"], p["prediction_id"]))
        for i, p in enumerate(ps):
            t = p["created_ts"]
            hour_end = t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            cands = []
            later = [c for c in clr.get(room, []) if c >= t]
            if later:
                cands.append((min(later), 0, "clear"))
            if i + 1 < len(ps):
                cands.append((ps[i + 1]["created_ts"], 1, "prediction"))
            cands.append((hour_end, 2, "hour"))
            until, _, by = min(cands)
            out[p["prediction_id"]] = dict(p, active_from=t, active_until=until, ended_by=by)
    return out


def airing_outcomes(clicks_attached, stored):
    by_room = defaultdict(list)
    for r in stored:
        by_room[key(r["classroom_number"])].append(r)
    out = {}
    m1, m4, m5, m10 = (dt.timedelta(minutes=n) for n in (1, 4, 5, 10))
    for click, p in clicks_attached:
        rows = by_room.get(key(click["room"]), [])
        c = as_utc(click["clicked_ts"]).astimezone(BERLIN).replace(tzinfo=None)
        before_c = [r["timestamp"] for r in rows if r["timestamp"] <= c]
        if not before_c:
            continue
        a = max(before_c)

        def mean(sel, col):
            vals = [r[col] for r in sel if r[col] is not None]
            return sum(vals) / len(vals) if vals else None
        cur_rows = [r for r in rows if a - m1 < r["timestamp"] <= c]
        fut_rows = [r for r in rows if a + m4 < r["timestamp"] <= c + m5]
        if not fut_rows:
            later = sorted(r["timestamp"] for r in rows if r["timestamp"] > c + m5 and r["timestamp"] > a + m4)
            if later and later[0] <= c + m10:
                fut_rows = [r for r in rows if r["timestamp"] == later[0]]
        row = {}
        for m, col in (("co2", "co2_values"), ("temperature", "temperature"), ("humidity", "humidity")):
            cur = mean(cur_rows, col)
            if m == "co2" and cur is not None:
                cur = round(cur, 2)
            fut = mean(fut_rows, col)
            chg = ((fut - cur) / cur * 100) if (cur is not None and fut is not None and cur != 0) else 0.0
            row[f"current_{m}"], row[f"future_{m}"], row[f"{m}_change"] = cur, fut, chg
            row[f"{m}_verdict"] = "improved" if chg < 0 else "worse" if chg > 0 else "unchanged"
        if all(row[f"future_{m}"] is None for m in ("co2", "temperature", "humidity")):
            continue
        row["decision"] = "Fenster öffnen" if p["open_class"] == 1 else "Fenster schließen"
        out[click["click_id"]] = row
    return out
