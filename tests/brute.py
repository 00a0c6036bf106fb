"""Plain-Python versions of the tick rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import json
import math
from decimal import Decimal, ROUND_HALF_UP

FIELDS = ("type", "code", "timestamp", "trade_price", "trade_volume")


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


def parse_json(text: str):
    """Standard JSON only; a repeated key keeps its last value."""
    return json.loads(text, parse_constant=_reject_constant)


def jvm_double_text(x: float) -> str:
    """Double.toString: shortest digits, plain in [1e-3, 1e7), else d.dddE<exp>."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    a = abs(x)
    digits, exp = _shortest(a)
    if 1e-3 <= a < 1e7:
        point = exp + 1
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    rest = digits[1:] or "0"
    return f"{sign}{digits[0]}.{rest}E{exp}"


def _shortest(a: float):
    mantissa, _, exp = f"{a:.17e}".partition("e")
    r = repr(a)
    if "e" in r:
        m, _, e = r.partition("e")
        d = m.replace(".", "").rstrip("0") or "0"
        return d, int(e)
    ip, _, fp = r.partition(".")
    if ip != "0":
        d = (ip + fp).rstrip("0")
        return d, len(ip) - 1
    stripped = fp.lstrip("0")
    return stripped.rstrip("0"), -(len(fp) - len(stripped)) - 1


def as_text(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, float):
        return jvm_double_text(v)
    return str(v)


def as_long(v) -> int:
    if isinstance(v, bool):
        return 1 if v else 0
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else 0
    if isinstance(v, str):
        s = v.strip()
        try:
            return int(s)
        except ValueError:
            try:
                f = float(s)
                return int(f) if math.isfinite(f) else 0
            except ValueError:
                return 0
    return 0


def as_double(v) -> float:
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            number = float(v.strip())
            return number if math.isfinite(number) else 0.0
        except ValueError:
            return 0.0
    return 0.0


def read_tick(text: str):
    """(reason, fields) for a text: reason is None and fields a dict when accepted."""
    try:
        obj = parse_json(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(f not in obj for f in FIELDS):
        return "missing_field", None
    return None, {
        "type": as_text(obj["type"]), "code": as_text(obj["code"]),
        "timestamp": as_long(obj["timestamp"]),
        "trade_price": as_double(obj["trade_price"]), "trade_volume": as_double(obj["trade_volume"]),
        "stream_type": obj.get("stream_type") if isinstance(obj.get("stream_type"), str) else None,
    }


def round_half_up(x: float, digits: int = 3) -> float:
    if not math.isfinite(x):
        return x
    q = Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q) + 0.0


def mean_matches(got: float, prices: list[float], digits: int = 3) -> bool:
    """A rounded mean is right when it equals the exact mean rounded, or when the
    exact mean lies within n * 2^-52 * |mean| of a midpoint and got is either neighbour."""
    n = len(prices)
    exact = sum(Decimal(p) for p in prices) / Decimal(n)
    want = float(exact.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
    if got == want:
        return True
    if n < 2:
        return False
    unit = Decimal(1).scaleb(-digits)
    lower = (exact / unit).to_integral_value(rounding="ROUND_FLOOR") * unit
    mid = lower + unit / 2
    tol = Decimal(n) * Decimal(2) ** -52 * abs(exact)
    if abs(exact - mid) <= tol:
        return got in (float(lower), float(lower + unit)) or abs(got) in (float(abs(lower)), float(abs(lower + unit)))
    return False
