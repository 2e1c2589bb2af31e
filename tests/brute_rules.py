"""A direct, row-at-a-time statement of the line rules, used only to check the Spark validator.

It parses with Python's ``json`` module and checks each rule in plain code; the
Spark implementation must give the same verdict for every line.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FIXED = ["job_id", "driver_id", "start_time", "start_state", "start_coordinate", "end_time", "end_state", "end_coordinate"]
TIME_RE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\Z", re.ASCII
)


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def _pairs(pairs):
    d = {}
    dups = []
    for k, v in pairs:
        if k in d:
            dups.append(k)
        d[k] = v
    if dups:
        d["\x00dups"] = dups
    return d


def parse(raw: str):
    """(ok, value, duplicate top-level keys)."""
    text = raw.strip(" \t\r\n")
    try:
        value = json.loads(text, parse_constant=_no_constants, object_pairs_hook=_pairs)
    except (ValueError, _Bad, RecursionError):
        return False, None, []
    dups = []
    if isinstance(value, dict):
        dups = value.pop("\x00dups", [])
    _strip_dups(value)
    return True, value, dups


def _strip_dups(v):
    if isinstance(v, dict):
        v.pop("\x00dups", None)
        for x in v.values():
            _strip_dups(x)
    elif isinstance(v, list):
        for x in v:
            _strip_dups(x)


def parse_time(text, strict):
    """(wall, instant) or None."""
    if not isinstance(text, str):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, hh, mm, ss, frac, off = m.groups()
    if strict and hh is None:
        return None
    try:
        micro = int((frac or "0")[:6].ljust(6, "0"))
        wall = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0), micro)
    except ValueError:
        return None
    minutes = 0
    if off and off != "Z":
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        minutes = (oh * 60 + om) * (-1 if off[0] == "-" else 1)
    return wall, wall - dt.timedelta(minutes=minutes), off is not None


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _coord(v, strict):
    if not isinstance(v, list) or len(v) != 2:
        return None
    out = []
    for x in v:
        if _is_number(x):
            out.append(float(x))
        elif not strict and isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", x):
            out.append(float(x))
        else:
            return None
    return out


def verdict(raw: str, strict: bool = False) -> str | None:
    ok, doc, dups = parse(raw)
    if not ok:
        return "syntax"
    trip = _schema(doc, strict)
    if trip is None:
        return "schema"
    stops = [k for k in doc if k not in FIXED]
    if not all(re.fullmatch(r"leg_[1-9][0-9]?", k) for k in stops):
        return "legs"
    nums = sorted(int(k[4:]) for k in stops)
    if len(nums) > 20 or nums != list(range(1, len(nums) + 1)):
        return "legs"
    if strict and any(k not in FIXED for k in dups):
        return "legs"
    start, end = trip["start"], trip["end"]
    legs = [trip["stops"][f"leg_{i}"] for i in range(1, len(nums) + 1)]
    n = len(legs)
    if strict:
        good = start <= end and start <= legs[0]["arrive"] and legs[-1]["leave"] <= end
        good = good and all(s["arrive"] <= s["leave"] for s in legs)
        good = good and all(legs[i]["leave"] < legs[i + 1]["arrive"] for i in range(n - 1))
        if not good:
            return "timings"
    else:
        if start > end or start > legs[0]["arrive"] or (n >= 2 and end < legs[-1]["leave"]):
            return "timings"
        if any(legs[i]["leave"] > legs[i + 1]["arrive"] for i in range(1, n - 1)):
            return "timings"
    if doc["start_state"] == "UNLOADED" and legs[0]["type"] == "UNLOAD":
        return "loading"
    return None


def _schema(doc, strict):
    if not isinstance(doc, dict):
        return None
    if any(k not in doc for k in FIXED + ["leg_1"]):
        return None
    for k in doc:
        if k not in FIXED and not re.fullmatch(r"(leg_[0-9]+)+", k):
            return None
    job_id, driver_id = doc["job_id"], doc["driver_id"]
    if not isinstance(job_id, str) or not isinstance(driver_id, str) or len(job_id) > 255:
        return None
    if doc["start_state"] not in ("LOADED", "UNLOADED") or doc["end_state"] not in ("LOADED", "UNLOADED"):
        return None
    if not isinstance(doc["start_state"], str) or not isinstance(doc["end_state"], str):
        return None
    times = []
    start = parse_time(doc["start_time"], strict)
    end = parse_time(doc["end_time"], strict)
    if start is None or end is None:
        return None
    times += [start, end]
    if _coord(doc["start_coordinate"], strict) is None or _coord(doc["end_coordinate"], strict) is None:
        return None
    stops = {}
    for k, v in doc.items():
        if k in FIXED:
            continue
        number = k[4:].lstrip("0") or "0"
        if len(job_id) + 1 + len(number) > 255:
            return None
        if not isinstance(v, dict) or sorted(v) != sorted(["arrive_time", "type", "leave_time", "coordinate"]):
            return None
        if v["type"] not in ("LOAD", "UNLOAD") or not isinstance(v["type"], str):
            return None
        a, lv = parse_time(v["arrive_time"], strict), parse_time(v["leave_time"], strict)
        if a is None or lv is None or _coord(v["coordinate"], strict) is None:
            return None
        times += [a, lv]
        stops[k] = {"arrive": a[1], "leave": lv[1], "type": v["type"]}
    offsets = sum(1 for t in times if t[2])
    if offsets not in (0, len(times)):
        return None
    return {"start": start[1], "end": end[1], "stops": stops}
