"""JSON, time and grouping helpers. Timestamps are integer microseconds, and rows are dictionaries."""

import json
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq

SECOND = 10**6
HOUR = 3600 * SECOND
DAY = 24 * HOUR

INVALID = object()


def table_to_rows(table: pa.Table) -> list[dict]:
    fields = [
        field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def read_table(folder, name):
    return table_to_rows(pq.read_table(f"{folder}/{name}.parquet"))


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json(raw_json):
    try:
        return json.loads(
            raw_json,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def as_object(value):
    return value if isinstance(value, dict) else None


def field(value, *path):
    for name in path:
        value = (as_object(value) or {}).get(name)
    return value


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Decimal):
        fixed_point = format(value, "f")
        return (
            "0"
            if value == 0
            else (
                fixed_point.rstrip("0").rstrip(".")
                if "." in fixed_point
                else fixed_point
            )
        )
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def json_type_name(value):
    names = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    return names[type(value)]


def seconds_to_micros(seconds):
    return round(Fraction(float(seconds)) * SECOND)


def micros_to_date(ts):
    return date(1970, 1, 1) + timedelta(days=ts // DAY)


def last_segment(name):
    return None if name is None else name.split(".")[-1]


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def order_by(rows, *columns):
    """Return the rows sorted by the given columns, nulls first."""
    return sorted(
        rows,
        key=lambda row: [(row[column] is not None, row[column]) for column in columns],
    )


def group_by(rows, *columns):
    """Return a ``(key dict, rows)`` pair for each group, preserving row order."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return [(dict(zip(columns, key)), group_rows) for key, group_rows in groups.items()]


def indexed(rows, *columns):
    return defaultdict(
        list,
        {
            tuple(key.values()): group_rows
            for key, group_rows in group_by(rows, *columns)
        },
    )


def column_values(rows, column):
    return [row[column] for row in rows]


def count_distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def quantile(values, q):
    if not values:
        return None
    values, position = sorted(values), q * (len(values) - 1)
    low = values[int(position)]
    high = values[min(int(position) + 1, len(values) - 1)]
    return low + (high - low) * (position - int(position))


def sql_and(*flags):
    """AND in three-valued logic."""
    return False if False in flags else None if None in flags else True


def sql_or(*flags):
    """OR in three-valued logic."""
    return True if True in flags else None if None in flags else False


def sql_not(flag):
    return None if flag is None else not flag


def update_running_count(count, flag):
    """Update a running count of true flags. The count stays null until the first non-null flag."""
    return count if flag is None else (count or 0) + flag
