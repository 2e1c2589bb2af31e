"""Validation of JSON-lines trip records.

Every landing line gets one verdict: the first failing check in the order
syntax, schema, legs, timings, loading, or none. All checks are column
expressions over the parsed line, evaluated in one narrow pass with no shuffle
and no Python UDF, so the work grows linearly with the lines and splits across
any number of tasks.

Two rule sets exist. ``lenient`` is the permissive set: numeric text passes as
a coordinate, a date alone passes as a time, a repeated stop key keeps its last
value, four time-order checks run, and a trip that starts unloaded but unloads
first is flagged but still accepted. ``strict`` tightens each of these:
numbers only, times with a clock, no repeated stop key, the full time order,
and loading failures rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork import schemas as S
from legwork.functions import json_text as J
from legwork.functions.times import CLOCK_PART, DATE_PART, OFFSET_PART, has_offset, parse_time, plain_time
from legwork.session import configure

LENIENT = "lenient"
STRICT = "strict"
RULES = (LENIENT, STRICT)

ENDS = ("start", "end")
# The fixed fields of a trip object, and its stops by key.
TRIP_TYPE = (
    "struct<job_id string, driver_id string, start_state string, end_state string, start_time string, end_time string, "
    "start_coordinate string, end_coordinate string>"
)
STOPS_TYPE = "map<string, struct<arrive_time string, leave_time string, type string, coordinate string>>"
# The same, for lines in which every value has the expected form.
PLAIN_STOP = "struct<arrive_time string, leave_time string, type string, coordinate array<double>>"
PLAIN_TYPE = (
    "struct<job_id string, driver_id string, start_state string, end_state string, start_time string, end_time string, "
    f"start_coordinate array<double>, end_coordinate array<double>, {', '.join(f'leg_{n} {PLAIN_STOP}' for n in range(1, S.MAX_STOPS + 1))}>"
)
# Longer lines are left to the general parser, which has limits of its own.
PLAIN_BYTES = 1 << 20
# A number too large for a double, as written in canonical text.
INFINITE = '"-?+Infinity"'
# A stop key the legs check accepts: leg_N, N from 1 without leading zeros.
STOP_KEY = r"^leg_[1-9][0-9]?\z"

RULE_COLUMNS = [
    "syntax_ok",
    "schema_ok",
    "schema_ok_strict",
    "legs_ok",
    "legs_ok_strict",
    "timings_ok",
    "timings_ok_strict",
    "loading_ok",
]


def _check_rules(rules: str) -> None:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, not {rules!r}")


def _record(strict: bool, offsets: bool) -> str:
    """The pattern of a valid trip object, as :func:`json_text.canonical` writes it: without spaces, keys in order.

    Quotes inside texts are escaped there, so a text can't pass for a part of the object. The times have offsets in all places or in none.
    Every repetition is possessive, as the others recurse once for each turn and a long text would overflow the stack.
    """
    number = r"-?[0-9]++(?:\.[0-9]++)?+(?:E-?[0-9]++)?+"
    item = rf"(?:{number}|{INFINITE})" if strict else rf'(?:{number}|{INFINITE}|"[+-]?+[0-9]++(?:\.[0-9]++)?+")'
    place = rf"\[{item},{item}\]"
    clock = CLOCK_PART + (OFFSET_PART if offsets else "")
    # Only a time with a clock can have an offset.
    time = f'"{DATE_PART}{clock}"' if strict or offsets else f'"{DATE_PART}(?:{clock})?+"'
    text = r'"(?:[^"\\]++|\\.)*+"'
    state, kind = (f'"(?:{"|".join(values)})"' for values in (S.STATES, S.STOP_TYPES))
    # Any key other than the fixed ones is one or more stop keys in a row; exact numbering is the legs check.
    stop = rf'"(?:leg_[0-9]++)++":\{{"arrive_time":{time},"coordinate":{place},"leave_time":{time},"type":{kind}\}}'
    return (
        rf'^\{{"driver_id":{text},"end_coordinate":{place},"end_state":{state},"end_time":{time},"job_id":{text},'
        rf'(?:{stop},)++"start_coordinate":{place},"start_state":{state},"start_time":{time}\}}\z'
    )


def _plain_record(offsets: bool) -> str:
    """The pattern of a line that is one JSON object with only the keys of a trip, in any order, and values that both rule sets allow.

    A line that matches is well-formed JSON, so its values can be read straight into columns. It may still lack a key or repeat one.
    Rare forms, such as numbers with exponents or escapes within keys, don't match and are left to the general parser.
    """
    gap = r"[ \t\r\n]*+"
    colon, comma = f"{gap}:{gap}", f"{gap},{gap}"
    number = r"-?+(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?+"
    place = rf"\[{gap}{number}{comma}{number}{gap}\]"
    time = f'"{DATE_PART}{CLOCK_PART}{OFFSET_PART if offsets else ""}"'
    # Half of a surrogate pair is no character.
    text = r'"(?:[^"\\\x00-\x1F\uFFFD]++|\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4}))*+"'
    state, kind = (f'"(?:{"|".join(values)})"' for values in (S.STATES, S.STOP_TYPES))
    field = rf'"(?:(?:arrive|leave)_time"{colon}{time}|type"{colon}{kind}|coordinate"{colon}{place})'
    stop = rf"\{{{gap}{field}(?:{comma}{field}){{3}}+{gap}\}}"
    numbers = "|".join(str(n) for n in range(S.MAX_STOPS, 0, -1))
    ends = rf'(?:start|end)_(?:time"{colon}{time}|state"{colon}{state}|coordinate"{colon}{place})'
    member = rf'"(?:leg_(?:{numbers})"{colon}{stop}|{ends}|(?:job|driver)_id"{colon}{text})'
    return rf"^{gap}\{{{gap}{member}(?:{comma}{member})*+{gap}\}}{gap}\z"


def _is_plain(raw: Column) -> Column:
    """Whether a line has the common form that :func:`_plain_record` describes, its times with offsets in all places or in none."""
    shaped = raw.rlike(_plain_record(False)) | raw.rlike(_plain_record(True))
    return F.coalesce((F.octet_length(raw) <= PLAIN_BYTES) & shaped, F.lit(False))


def _plain_entries(plain: Column) -> Column:
    """The stops of a line in the common form: key and typed values."""
    stops = F.array(*(plain[f"leg_{n}"] for n in range(1, S.MAX_STOPS + 1)))
    numbered = F.transform(stops, lambda s, i: F.when(s.isNotNull(), _entry(F.concat(F.lit("leg_"), (i + 1).cast("string")), s, _item)))
    return F.filter(numbered, lambda e: e.isNotNull())


def _entry(key: Column, stop: Column, part) -> Column:
    times = (stop[name].alias(name) for name in ("arrive_time", "leave_time", "type"))
    return F.struct(key.alias("key"), *times, part(stop["coordinate"], 1).alias("x"), part(stop["coordinate"], -1).alias("y"))


def _item(coordinate: Column, place: int) -> Column:
    """The first (1) or last (-1) number of a coordinate, given as an array of two. Adding zero drops the sign of a negative zero."""
    return F.get(coordinate, F.lit(0 if place == 1 else 1)) + F.lit(0.0)


def _written_ok(strict: bool) -> Column:
    """Whether the line's value has the keys, types, enumerations and time texts of a trip."""
    text = F.col("_text")
    shaped = text.rlike(_record(strict, False)) | text.rlike(_record(strict, True))
    general = shaped & text.contains(',"leg_1":{') & (~text.contains('Infinity"') | ~_infinite_text(F.col("_value")))
    plain = F.col("_plain")
    complete = F.lit(True)
    for key in S.REQUIRED_KEYS:
        complete = complete & plain[key].isNotNull()
    return F.when(F.col("_is_plain"), complete).otherwise(general)


def _infinite_text(value: Column) -> Column:
    """Whether a coordinate holds the text of an infinite number, which canonical text doesn't tell from the number."""
    places = F.transform(
        F.map_values(J.as_object(value)),
        lambda v: F.coalesce(J.as_array(v), J.as_array(J.member(J.as_object(v), "coordinate")), F.array().cast("array<variant>")),
    )
    return F.exists(F.flatten(places), lambda i: J.is_string(i) & J.text_value(i).isin("Infinity", "-Infinity"))


def _part(coordinate: Column, place: int) -> Column:
    """The first (1) or last (-1) number of a coordinate, given as the text of a JSON array."""
    return F.btrim(F.substring_index(coordinate, ",", place), F.lit('[]"')).try_cast("double")


def _stops(entries: Column, read_time) -> Column:
    """The stops of a trip, sorted by number, from its keys and typed values."""
    timed = F.transform(
        entries,
        lambda e: F.struct(
            e.alias("stop"),
            read_time(e["arrive_time"]).alias("arrive"),
            read_time(e["leave_time"]).alias("leave"),
        ),
    )
    return F.sort_array(
        F.transform(
            timed,
            lambda s: F.struct(
                F.substring(s["stop"]["key"], 5, 3).try_cast("int").alias("leg"),
                s["arrive"]["instant"].alias("arrive_at"),
                s["leave"]["instant"].alias("leave_at"),
                s["arrive"]["wall"].alias("arrive_time"),
                s["leave"]["wall"].alias("leave_time"),
                s["stop"]["type"].alias("type"),
                s["stop"]["x"].alias("x"),
                s["stop"]["y"].alias("y"),
                s["stop"]["key"].alias("key"),
            ),
        )
    )


def _stop_number_length(key: Column) -> Column:
    """The length of the stop number as it appears in a leg id: the characters after ``leg_``, no leading zeros."""
    number = F.substring(key, 5, 1 << 20)
    return F.when(number.startswith("0"), F.length(F.regexp_replace(number, r"^0+(?=[0-9])", ""))).otherwise(F.length(number))


def parse_lines(
    lines: DataFrame, keep_trip: bool = True, rules: str | None = None, only: list[str] | None = None
) -> DataFrame:
    """Add the parsed trip and every rule result to a frame of ``raw`` lines.

    Columns added: ``syntax_ok``, ``schema_ok``/``schema_ok_strict``,
    ``legs_ok``/``legs_ok_strict``, ``timings_ok``/``timings_ok_strict``,
    ``loading_ok`` and the typed trip fields ``job_id``, ``driver_id``,
    ``start_state``, ``end_state``, ``_start``/``_end`` (parsed times),
    ``_start_xy``/``_end_xy`` (coordinates) and ``_legs`` (stops sorted by
    number). Each rule is meaningful only where the previous rules pass.
    With ``keep_trip`` false only ``job_id`` of the trip fields is kept, which
    is all that classification needs; with ``rules`` set, only that rule set's
    columns are kept, so the other set is never evaluated; with ``only`` set, no
    other column than these is added or evaluated.
    """
    configure(lines.sparkSession)
    base = lines.columns
    keep = _rule_columns(rules) if only is None else only
    raw = F.col("raw")

    # Most lines have the common form and are read at once; only the others take the way through a variant.
    df = lines.select(*base, _is_plain(raw).alias("_is_plain"))
    is_plain, other = F.col("_is_plain"), F.col("_other")
    base_plain = [*base, "_is_plain", "_plain"]
    df = df.select(*base, "_is_plain", F.from_json(F.when(is_plain, raw), PLAIN_TYPE).alias("_plain"), F.when(~is_plain, raw).alias("_other"))
    df = df.select(*base_plain, "_other", J.line_marker(other).alias("_marker"))
    df = df.select(*base_plain, "_marker", J.wrapped_value(other, F.col("_marker")).alias("_wrapped"))
    wrapped = F.col("_wrapped")
    syntax_ok = is_plain | J.is_single_value(wrapped, F.col("_marker"))
    df = df.select(*base_plain, syntax_ok.alias("syntax_ok"), J.first_value(wrapped).alias("_value"))
    value = F.col("_value")
    # Of the values, only stops are objects.
    stops = F.filter(F.map_entries(value.try_cast(STOPS_TYPE)), lambda e: e["value"].isNotNull())
    df = df.select(
        *base_plain,
        "syntax_ok",
        "_value",
        J.canonical(value).alias("_text"),
        value.try_cast(TRIP_TYPE).alias("_trip"),
        F.when(is_plain, _plain_entries(F.col("_plain")))
        .otherwise(F.transform(stops, lambda e: _entry(e["key"], e["value"], _part)))
        .alias("_entries"),
    )

    # A line has either the one or the other.
    plain, trip, entries = F.col("_plain"), F.col("_trip"), F.col("_entries")
    texts = ["job_id", "driver_id", "start_state", "end_state"]
    times = [f"{end}_time" for end in ENDS]

    def place(end: str) -> Column:
        name = f"{end}_coordinate"
        parts = {c: F.coalesce(_item(plain[name], i), _part(trip[name], i)) for c, i in (("x", 1), ("y", -1))}
        return F.struct(*(part.alias(c) for c, part in parts.items())).alias(f"_{end}_xy")

    df = df.select(
        *base,
        "syntax_ok",
        *(F.coalesce(plain[name], trip[name]).alias(name) for name in texts),
        *(F.coalesce(plain[name], trip[name]).alias(f"_{name}") for name in times),
        *(place(end) for end in ENDS),
        "_entries",
        *(_written_ok(strict).alias(f"_written_ok{end}") for end, strict in (("", False), ("_strict", True)) if f"schema_ok{end}" in keep),
    )
    # Whether the times have offsets; a line where only some do fails the schema check.
    offsets = F.coalesce(has_offset(F.col("_start_time")), F.lit(False))
    fields = ["syntax_ok", *texts]
    df = df.select(
        *base,
        *fields,
        *(F.when(offsets, parse_time(F.col(f"_{end}_time"))).otherwise(plain_time(F.col(f"_{end}_time"))).alias(f"_{end}") for end in ENDS),
        *(f"_{end}_xy" for end in ENDS),
        F.when(offsets, _stops(entries, parse_time)).otherwise(_stops(entries, plain_time)).alias("_legs"),
        *(f"_written_ok{end}" for end in ("", "_strict") if f"schema_ok{end}" in keep),
    )

    fields += ["_start", "_end", "_start_xy", "_end_xy", "_legs"]
    df = df.select(
        *base,
        *fields,
        *(rule().alias(name) for name, rule in _RULES.items() if name in keep),
    )
    if only is not None:
        df = df.select(*base, *only)
    elif not keep_trip:
        df = df.select(*base, "job_id", *keep)
    else:
        df = df.select(*[c for c in df.columns if c not in RULE_COLUMNS or c in keep])
    return _barrier(df)


# Keep no rule columns: for lines already known to be accepted.
NO_RULES = "none"


def _rule_columns(rules: str | None) -> list[str]:
    if rules is None:
        return RULE_COLUMNS
    if rules == NO_RULES:
        return []
    _check_rules(rules)
    suffix = "_strict" if rules == STRICT else ""
    return ["syntax_ok", "schema_ok" + suffix, "legs_ok" + suffix, "timings_ok" + suffix, "loading_ok"]


def _barrier(df: DataFrame) -> DataFrame:
    """Keep later filters above the parsed columns.

    The optimizer pushes a filter below projections by substituting each
    column with its defining expression; for the staged parse that would
    copy the whole expression tree once per reference. A filter cannot move
    below a generator's output, so the row is passed through a one-element
    ``inline``, which costs one struct per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _schema_ok(strict: bool) -> Column:
    job_id, legs = F.col("job_id"), F.col("_legs")
    number_length = F.array_max(F.transform(legs["key"], _stop_number_length))
    ok = (
        F.col("_written_ok_strict" if strict else "_written_ok")
        & F.col("_start.wall").isNotNull()
        & F.col("_end.wall").isNotNull()
        & F.forall(legs, lambda s: s["arrive_time"].isNotNull() & s["leave_time"].isNotNull() & s["type"].isNotNull() & s["x"].isNotNull())
        & (F.length(job_id) + 1 + number_length <= S.MAX_ID_LENGTH)
    )
    return F.coalesce(ok, F.lit(False))


def _legs_ok(strict: bool) -> Column:
    legs = F.col("_legs")
    ok = (
        (F.size(legs) <= S.MAX_STOPS)
        & (legs["leg"] == F.sequence(F.lit(1), F.size(legs)))
        & F.forall(legs["key"], lambda k: k.rlike(STOP_KEY))
    )
    if strict:
        # Of a repeated key only the last value is among the stops.
        written = F.filter(F.json_object_keys(F.col("raw")), lambda k: ~k.isin(S.FIXED_KEYS))
        ok = ok & (F.size(written) == F.size(legs))
    return F.coalesce(ok, F.lit(False))


def _timings_ok_lenient() -> Column:
    legs = F.col("_legs")
    n = F.size(legs)
    start, end = F.col("_start")["instant"], F.col("_end")["instant"]
    first, last = F.get(legs, 0), F.get(legs, n - 1)
    late_middle = F.filter(
        legs,
        lambda s, i: (i >= 1) & (i <= n - 2) & (s["leave_at"] > F.get(legs, i + 1)["arrive_at"]),
    )
    bad = (
        (start > end)
        | (start > first["arrive_at"])
        | ((n >= 2) & (end < last["leave_at"]))
        | (F.size(late_middle) > 0)
    )
    return F.coalesce(~bad, F.lit(False))


def _timings_ok_strict() -> Column:
    legs = F.col("_legs")
    n = F.size(legs)
    start, end = F.col("_start")["instant"], F.col("_end")["instant"]
    first, last = F.get(legs, 0), F.get(legs, n - 1)
    not_before_next = F.filter(
        legs,
        lambda s, i: (i <= n - 2) & ~F.coalesce(s["leave_at"] < F.get(legs, i + 1)["arrive_at"], F.lit(False)),
    )
    good = (
        (start <= end)
        & (start <= first["arrive_at"])
        & F.forall(legs, lambda s: s["arrive_at"] <= s["leave_at"])
        & (F.size(not_before_next) == 0)
        & (last["leave_at"] <= end)
    )
    return F.coalesce(good, F.lit(False))


def _loading_ok() -> Column:
    first_type = F.get(F.col("_legs"), 0)["type"]
    unloads_empty = (F.col("start_state") == "UNLOADED") & (first_type == "UNLOAD")
    return F.coalesce(~unloads_empty, F.lit(True))


# Beside ``syntax_ok``, which the parse itself gives. Only the rules asked for are put together, as that alone takes long for a small batch.
_RULES = {
    "schema_ok": lambda: _schema_ok(strict=False),
    "schema_ok_strict": lambda: _schema_ok(strict=True),
    "legs_ok": lambda: _legs_ok(strict=False),
    "legs_ok_strict": lambda: _legs_ok(strict=True),
    "timings_ok": _timings_ok_lenient,
    "timings_ok_strict": _timings_ok_strict,
    "loading_ok": _loading_ok,
}


def reason(rules: str = LENIENT) -> Column:
    """The first failing check of a parsed line, or null when all pass."""
    _check_rules(rules)
    suffix = "_strict" if rules == STRICT else ""
    return (
        F.when(~F.col("syntax_ok"), "syntax")
        .when(~F.col("schema_ok" + suffix), "schema")
        .when(~F.col("legs_ok" + suffix), "legs")
        .when(~F.col("timings_ok" + suffix), "timings")
        .when(~F.col("loading_ok"), "loading")
    )


def accepted(error_type: Column, rules: str = LENIENT) -> Column:
    """Lenient rules load a line flagged for loading; strict rules reject it."""
    _check_rules(rules)
    if rules == STRICT:
        return error_type.isNull()
    return error_type.isNull() | (error_type == "loading")


def classify(lines: DataFrame, rules: str = LENIENT) -> DataFrame:
    """``source_file, raw, error_type, accepted`` for every line, repeats kept."""
    parsed = parse_lines(lines.select("source_file", "raw"), keep_trip=False, rules=rules)
    return parsed.select(
        "source_file", "raw", reason(rules=rules).alias("error_type")
    ).withColumn("accepted", accepted(F.col("error_type"), rules))


def classify_with_trip(lines: DataFrame, rules: str = LENIENT, keep_trip: bool = False) -> DataFrame:
    """As :func:`classify`, keeping ``job_id`` (or every parsed trip field) for later stages."""
    parsed = parse_lines(lines, keep_trip=keep_trip, rules=rules)
    return parsed.withColumn("error_type", reason(rules=rules)).withColumn(
        "accepted", accepted(F.col("error_type"), rules)
    )


def validate_syntax(lines: DataFrame) -> DataFrame:
    """Every line with ``syntax_ok``: exactly one well-formed JSON value."""
    parsed = parse_lines(lines.select("source_file", "raw"), only=["syntax_ok"])
    return parsed.select("source_file", "raw", "syntax_ok")


def validate_schema(lines: DataFrame, rules: str = LENIENT) -> DataFrame:
    """Well-formed lines with ``schema_ok``: keys, types, enumerations, coordinates, time text."""
    _check_rules(rules)
    col = "schema_ok_strict" if rules == STRICT else "schema_ok"
    parsed = parse_lines(lines.select("source_file", "raw"), only=["syntax_ok", col])
    return parsed.filter("syntax_ok").select("source_file", "raw", F.col(col).alias("schema_ok"))


def validate_legs(lines: DataFrame) -> DataFrame:
    """Lines passing the schema with ``legs_ok``: stop keys numbered exactly 1 to n, n at most 20."""
    parsed = parse_lines(lines.select("source_file", "raw"), only=["syntax_ok", "schema_ok", "legs_ok"])
    return parsed.filter(F.col("syntax_ok") & F.col("schema_ok")).select("source_file", "raw", "legs_ok")


def validate_timings(lines: DataFrame, rules: str = LENIENT) -> DataFrame:
    """Lines passing the stop numbering with ``timings_ok`` under the chosen time-order rules."""
    _check_rules(rules)
    parsed = parse_lines(lines.select("source_file", "raw"), keep_trip=False, rules=rules)
    if rules == STRICT:
        passed = F.col("syntax_ok") & F.col("schema_ok_strict") & F.col("legs_ok_strict")
        return parsed.filter(passed).select("source_file", "raw", F.col("timings_ok_strict").alias("timings_ok"))
    passed = F.col("syntax_ok") & F.col("schema_ok") & F.col("legs_ok")
    return parsed.filter(passed).select("source_file", "raw", "timings_ok")


def validate_loading(lines: DataFrame) -> DataFrame:
    """Lines passing the lenient timings with ``loading_ok``: false when an unloaded start unloads first."""
    parsed = parse_lines(lines.select("source_file", "raw"), keep_trip=False, rules=LENIENT)
    passed = F.col("syntax_ok") & F.col("schema_ok") & F.col("legs_ok") & F.col("timings_ok")
    return parsed.filter(passed).select("source_file", "raw", "loading_ok")


def lenient_only_accepted(lines: DataFrame) -> DataFrame:
    """Lines the lenient rules accept and the strict rules reject, with the strict reason."""
    parsed = parse_lines(lines.select("source_file", "raw"), keep_trip=False)
    lenient = reason(rules=LENIENT)
    strict = reason(rules=STRICT)
    return parsed.select(
        "source_file",
        "raw",
        accepted(lenient, LENIENT).alias("_lenient_ok"),
        strict.alias("strict_error_type"),
    ).filter(F.col("_lenient_ok") & F.col("strict_error_type").isNotNull()).drop("_lenient_ok")
