"""A slow, direct reading of export documents, used to check the Spark jobs.

It follows the documented rules row by row with the standard json module,
so it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from zoneinfo import ZoneInfo

TOKYO = ZoneInfo("Asia/Tokyo")
_DIG = r"[0-9](?:_?[0-9])*"
_NUM = re.compile(rf"\s*[+-]?(?:{_DIG}(?:\.(?:{_DIG})?)?|\.{_DIG})(?:[eE][+-]?{_DIG})?\s*")
_SPECIAL = re.compile(r"\s*[+-]?(?:nan|inf|infinity)\s*", re.I)
_TIME = re.compile(
    r"(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))"
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?)?"
)


def number(value):
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        if _NUM.fullmatch(value) or _SPECIAL.fullmatch(value):
            return float(value)
    return None


def utc(value):
    if not isinstance(value, str):
        return None
    m = _TIME.fullmatch(value)
    if not m:
        return None
    g = m.groups()
    y, mo, d = (g[0], g[1], g[2]) if g[0] else (g[3], g[4], g[5])
    h, mi, s, frac, zone = g[6] or "0", g[7] or "0", g[8] or "0", g[9] or "", g[10]
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return None
    if zone is None:
        t = t.replace(tzinfo=TOKYO)
    elif zone == "Z":
        t = t.replace(tzinfo=dt.timezone.utc)
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 23 or mm > 59:
            return None
        t = t.replace(tzinfo=dt.timezone(sign * dt.timedelta(hours=hh, minutes=mm)))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def degrees(value):
    if not isinstance(value, str) or not value:
        return None, None
    parts = value.replace("°", "").split(", ")
    if len(parts) != 2:
        return None, None
    a, b = number(parts[0]), number(parts[1])
    return (a, b) if a is not None and b is not None else (None, None)


def geo(value):
    if not isinstance(value, str) or not value:
        return None, None
    parts = value.replace("geo:", "").split(",")
    if len(parts) < 2:
        return None, None
    a, b = number(parts[0]), number(parts[1])
    return (a, b) if a is not None and b is not None else (None, None)


def load(doc):
    try:
        return True, json.loads(doc)
    except (ValueError, RecursionError):
        return False, None


def dialect(data):
    if isinstance(data, list) and data and all(isinstance(x, dict) for x in data[:3]) and "startTime" in data[0]:
        return "iphone"
    if isinstance(data, dict) and "semanticSegments" in data:
        return "android"
    return "none"


def _wrong(seg, key, kind):
    return key in seg and not isinstance(seg[key], kind)


def misshapen(segment, fmt):
    if not isinstance(segment, dict):
        return True
    visit, activity = segment.get("visit"), segment.get("activity")
    if _wrong(segment, "visit", dict) or _wrong(segment, "activity", dict):
        return True
    if isinstance(visit, dict):
        if _wrong(visit, "topCandidate", dict):
            return True
        top = visit.get("topCandidate")
        if isinstance(top, dict) and _wrong(top, "placeLocation", dict if fmt == "android" else str):
            return True
    if isinstance(activity, dict):
        if _wrong(activity, "topCandidate", dict):
            return True
        if fmt == "android" and (_wrong(activity, "start", dict) or _wrong(activity, "end", dict)):
            return True
    if fmt == "android":
        if _wrong(segment, "timelinePath", list):
            return True
        if any(not isinstance(e, dict) for e in segment.get("timelinePath", [])):
            return True
    return False


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def candidates(doc):
    """Candidate rows of one document as dicts, or [] when it is not readable."""
    ok, data = load(doc)
    if not ok:
        return []
    fmt = dialect(data)
    if fmt == "none":
        return []
    segments = data["semanticSegments"] if fmt == "android" else data
    if not isinstance(segments, list):
        return []
    if any(misshapen(s, fmt) for s in segments):
        return []
    rows = []
    for s in segments:
        st, et = utc(s.get("startTime")), utc(s.get("endTime"))
        base = {"start_time": st, "end_time": et, "point_time": None, "visit_probability": None,
                "visit_placeid": None, "visit_semantictype": None, "activity_distancemeters": None,
                "activity_type": None, "activity_probability": None}
        if fmt == "android":
            for e in s.get("timelinePath", []):
                lat, lng = degrees(e.get("point"))
                rows.append(dict(base, type="timelinePath", point_time=utc(e.get("time")), latitude=lat, longitude=lng))
        if "visit" in s:
            v = s["visit"]
            top = v.get("topCandidate") or {}
            if fmt == "android":
                lat, lng = degrees((top.get("placeLocation") or {}).get("latLng"))
                place = top.get("placeId")
            else:
                lat, lng = geo(top.get("placeLocation"))
                place = top.get("placeID")
            rows.append(dict(base, type="visit", latitude=lat, longitude=lng,
                             visit_probability=number(v.get("probability")), visit_placeid=text(place),
                             visit_semantictype=text(top.get("semanticType"))))
        if "activity" in s:
            a = s["activity"]
            top = a.get("topCandidate") or {}
            for key in ("start", "end"):
                if fmt == "android":
                    end = a.get(key)
                    if not (isinstance(end, dict) and "latLng" in end):
                        continue
                    lat, lng = degrees(end["latLng"])
                else:
                    lat, lng = geo(a.get(key))
                    if lat is None or lng is None or lat == 0 or lng == 0:
                        continue
                rows.append(dict(base, type=f"activity_{key}", latitude=lat, longitude=lng,
                                 activity_distancemeters=number(a.get("distanceMeters")),
                                 activity_type=text(top.get("type")),
                                 activity_probability=number(top.get("probability"))))
    return rows


def same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
