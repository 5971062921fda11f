"""Brute-force Python versions of the gates and reports, for comparison.

They read the Parquet tables with pyarrow and use Python's own JSON parser,
which is strict RFC 8259 once NaN and Infinity are refused.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _refuse_constant(name):
    raise ValueError(name)


def kind(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r")
    if t == "":
        return "empty"
    try:
        v = json.loads(t, parse_constant=_refuse_constant)
    except (ValueError, RecursionError):
        return "invalid"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if v is None:
        return "null"
    return "scalar"


def load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_messages(folder):
    out = {}
    for r in load(folder, "topic_messages"):
        out.setdefault(r["message_id"], r)
    return out


def decoded(r):
    return bytes(r["data"]).decode("utf-8", "replace")


def objects(folder):
    """message_id -> (row, parsed object) for object bodies."""
    out = {}
    for mid, r in distinct_messages(folder).items():
        text = decoded(r)
        if kind(text) == "object":
            out[mid] = (r, json.loads(text.strip(" \t\n\r")))
    return out


def get(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def string(doc, *path):
    v = get(doc, *path)
    return v if isinstance(v, str) else None


def event_time(doc):
    """Event time in epoch microseconds, or None."""
    from datetime import datetime

    s = string(doc, "eventMetadata", "eventTimestamp")
    if s is None or not ISO.match(s):
        return None
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$", s)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    zone = "+00:00" if zone == "Z" else zone
    try:
        dt = datetime.fromisoformat(base + zone)
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    return int(dt.timestamp()) * 1_000_000 + micros


def micros(ts):
    import calendar

    return calendar.timegm(ts.utctimetuple()) * 1_000_000 + ts.microsecond


def brand_event_counts(folder):
    out = defaultdict(lambda: [0, None, None])
    for mid, (r, doc) in objects(folder).items():
        b = string(doc, "tailoredBrand", "tailoredBrandId")
        if b is None:
            continue
        key = (b, string(doc, "eventMetadata", "eventType"))
        c = out[key]
        c[0] += 1
        t = r["publish_time"]
        c[1] = t if c[1] is None or t < c[1] else c[1]
        c[2] = t if c[2] is None or t > c[2] else c[2]
    return {k: tuple(v) for k, v in out.items()}


def sessions(folder, gap_us=1800 * 1_000_000):
    per = defaultdict(list)
    for mid, (r, doc) in objects(folder).items():
        b = string(doc, "tailoredBrand", "tailoredBrandId")
        t = event_time(doc)
        if b is not None and t is not None:
            per[b].append(t)
    out = {}
    for b, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap_us:
                out[(b, start)] = (last + gap_us, n)
                start, n = t, 0
            last = t
            n += 1
        out[(b, start)] = (last + gap_us, n)
    return out


def status_transitions(folder):
    per = defaultdict(list)
    for mid, (r, doc) in objects(folder).items():
        b = string(doc, "tailoredBrand", "tailoredBrandId")
        t = event_time(doc)
        if b is not None and t is not None:
            per[b].append((t, micros(r["publish_time"]), mid, string(doc, "tailoredBrand", "status")))
    out = {}
    for b, evs in per.items():
        evs.sort(key=lambda e: (e[0], e[1], e[2]))
        for prev, cur in zip(evs, evs[1:]):
            if prev[3] != cur[3]:
                out[cur[2]] = (b, cur[0], prev[3], cur[3])
    return out


def out_of_order(folder):
    per = defaultdict(list)
    for mid, (r, doc) in objects(folder).items():
        b = string(doc, "tailoredBrand", "tailoredBrandId")
        t = event_time(doc)
        if b is not None and t is not None:
            per[b].append((micros(r["publish_time"]), mid, t))
    out = {}
    for b, evs in per.items():
        evs.sort()
        newest = None
        for p, mid, t in evs:
            if newest is not None and t < newest:
                out[mid] = (b, t, newest)
            newest = t if newest is None else max(newest, t)
    return out


def stored_documents(folder):
    """message_id -> _id for what the ingest stores (generated ids as None)."""
    objs = objects(folder)
    supplied = {}
    for mid, (r, doc) in objs.items():
        sid = doc.get("_id")
        if isinstance(sid, str):
            supplied.setdefault(sid, []).append((micros(r["publish_time"]), mid))
    winners = {sid: min(v)[1] for sid, v in supplied.items()}
    out = {}
    for mid, (r, doc) in objs.items():
        sid = doc.get("_id")
        if isinstance(sid, str):
            if winners[sid] == mid:
                out[mid] = sid
        else:
            out[mid] = None
    return out


def consume_acks(folder):
    return [
        (r["message_id"], r["attempt"], kind(decoded(r)) in ("empty", "null", "object"))
        for r in load(folder, "topic_messages")
    ]


def finite(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))


# ---- the publish API's binding rules, written out directly -------------------

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INT_TEXT = re.compile(r"^-?[0-9]+$")
_NUM_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MIN_EPOCH, END_EPOCH = -62135596800, 253402300800


class Reject(Exception):
    pass


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def bind_leaf(v, kind):
    if v is None:
        return None
    if kind == "string":
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, str):
            return v
        if _number(v):
            return repr(v) if isinstance(v, float) else str(v)
        raise Reject(kind)
    if kind == "int":
        if _number(v):
            if isinstance(v, float) and not math.isfinite(v):
                raise Reject(kind)
            n = math.trunc(v)
        elif isinstance(v, str) and v == "":
            n = 0
        elif isinstance(v, str) and _INT_TEXT.match(v):
            n = int(v)
        else:
            raise Reject(kind)
        if not INT_MIN <= n <= INT_MAX:
            raise Reject(kind)
        return n
    if kind == "double":
        if _number(v):
            return float(v)
        if isinstance(v, str) and v == "":
            return 0.0
        if isinstance(v, str) and _NUM_TEXT.match(v):
            return float(v)
        raise Reject(kind)
    if kind == "boolean":
        if isinstance(v, bool):
            return v
        if v in ("true", "false"):
            return v == "true"
        raise Reject(kind)
    if kind == "instant":
        if isinstance(v, str):
            t = event_time({"eventMetadata": {"eventTimestamp": v}})
            if t is None:
                raise Reject(kind)
            return t
        if _number(v):
            if not MIN_EPOCH <= v < END_EPOCH:
                raise Reject(kind)
            from decimal import Decimal

            return int(Decimal(repr(v) if isinstance(v, float) else v) * 1_000_000)
        raise Reject(kind)
    raise ValueError(kind)


def bind_value(v, spec):
    if spec.kind == "record":
        if v is None:
            return None
        if not isinstance(v, dict):
            raise Reject("record")
        return {f.name: bind_value(v.get(f.name), f.spec) for f in spec.fields}
    if spec.kind == "list":
        if v is None:
            return None
        if not isinstance(v, list):
            raise Reject("list")
        return [bind_value(e, spec.element) for e in v]
    if spec.kind == "map":
        if v is None:
            return None
        if not isinstance(v, dict):
            raise Reject("map")
        return {k: bind_value(e, spec.element) for k, e in v.items()}
    return bind_leaf(v, spec.kind)


def bind_request(body):
    """(ok, bound event) under the publish rules; event is None when not ok."""
    from brandflow.schemas import EVENT

    if body is None or kind(body) != "object":
        return False, None
    doc = json.loads(body.strip(" \t\n\r"))
    try:
        return True, bind_value(doc, EVENT)
    except Reject:
        return False, None


def java_double(x: float) -> str:
    """Java's Double.toString: plain decimal in [1e-3, 1e7), else d.dddE<n>."""
    from decimal import Decimal

    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7 and "e" not in r:
        return r if "." in r else r + ".0"
    sign, digits, exp = Decimal(r).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    exponent = len("".join(map(str, Decimal(r).as_tuple()[1]))) - 1 + exp
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return ("-" if sign else "") + mantissa + "E" + str(exponent)


def _instant_text(us: int) -> str:
    from datetime import datetime, timezone

    secs, frac = divmod(us, 1_000_000)
    base = datetime.fromtimestamp(secs, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    if frac == 0:
        return base + "Z"
    if frac % 1000 == 0:
        return f"{base}.{frac // 1000:03d}Z"
    return f"{base}.{frac:06d}Z"


_HTML = {"<": "\\u003c", ">": "\\u003e", "&": "\\u0026", "=": "\\u003d", "'": "\\u0027"}


def _text(s: str) -> str:
    out = json.dumps(s, ensure_ascii=False)
    for raw, esc in _HTML.items():
        out = out.replace(raw, esc)
    return out


def canonical_json(value, spec, path=""):
    """The publish path's JSON for a bound value (defaults already applied)."""
    if value is None:
        return "null"
    if spec.kind == "record":
        parts = []
        for f in spec.fields:
            v = value.get(f.name)
            if v is None:
                continue
            parts.append(_text(f.name) + ":" + canonical_json(v, f.spec, f"{path}.{f.name}" if path else f.name))
        return "{" + ",".join(parts) + "}"
    if spec.kind == "list":
        return "[" + ",".join(canonical_json(e, spec.element, path) for e in value) + "]"
    if spec.kind == "map":
        return "{" + ",".join(
            _text(k) + ":" + canonical_json(v, spec.element, path) for k, v in value.items() if v is not None
        ) + "}"
    if spec.kind == "string":
        return _text(value)
    if spec.kind == "boolean":
        return "true" if value else "false"
    if spec.kind == "int":
        return str(value)
    if spec.kind == "double":
        return java_double(value)
    if spec.kind == "instant":
        return _text(_instant_text(value))
    raise ValueError(spec.kind)


def with_defaults(value, spec):
    if spec.kind != "record" or value is None:
        return value
    out = {}
    for f in spec.fields:
        v = value.get(f.name)
        if f.spec.kind == "record":
            v = with_defaults(v, f.spec)
        elif v is None and f.default is not None:
            v = f.default
        out[f.name] = v
    return out
