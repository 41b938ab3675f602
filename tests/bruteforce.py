"""Plain-Python versions of the parse, validate, event-time and rollup rules, used as test oracles.

They run row by row on small inputs, independently of Spark.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

FIELDS = ["txn_id", "event_ts", "user_id", "card_id", "merchant", "category", "amount",
          "currency", "status", "city", "country", "lat", "lon"]
NUMERIC = {"amount", "lat", "lon"}
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?)?$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse(text):
    """13 fields, or None for each when the text is not one complete JSON object."""
    empty = {f: None for f in FIELDS}
    if text is None or text.strip() == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in NUMERIC:
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    return out


def valid(fields):
    return fields is not None and fields["txn_id"] is not None and fields["event_ts"] is not None


def iso_instant(s):
    if s is None:
        return None
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                     int((frac or "")[:6].ljust(6, "0")), tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        z = zone[1:].replace(":", "")
        t -= sign * timedelta(hours=int(z[:2]), minutes=int(z[2:]))
    return t


def to_micros(t):
    return (t - EPOCH) // timedelta(microseconds=1)


def silver_rows(messages):
    """messages: iterable of (partition, offset, value_text, kafka_ts). Returns dict rows."""
    out = []
    for p, o, text, ts in messages:
        f = parse(text)
        if valid(f):
            row = dict(f)
            row.update(partition=p, offset=o, json_str=text, kafka_ts=ts, event_time=iso_instant(f["event_ts"]))
            out.append(row)
    return out


def agg_amounts(amounts):
    vals = [a for a in amounts if a is not None]
    if not vals:
        return None, None, None
    if any(math.isnan(a) for a in vals):
        return math.nan, math.nan, math.nan
    return sum(vals), sum(vals) / len(vals), max(vals)


def minute_rollup(rows, key="card_id", unit_us=60_000_000):
    groups = defaultdict(list)
    for r in rows:
        if r["event_time"] is None:
            continue
        us = to_micros(r["event_time"])
        groups[(r[key], us - us % unit_us)].append(r["amount"])
    out = {}
    for (k, start), amounts in groups.items():
        s, a, m = agg_amounts(amounts)
        out[(k, start)] = (len(amounts), s, a, m)
    return out
