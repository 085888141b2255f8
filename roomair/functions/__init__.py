"""Column expressions: time zones and calendars, rounding, and the rule sets."""
