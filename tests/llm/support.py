"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, quality int"

_SYLLABLES = "ka lo mi ne ru sa ti vo ze pé bü do".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]


def generate_text(seed, num_words=60):
    """Generate synthetic text that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def table(spark, rows, schema):
    """Create a three-partition DataFrame from tuples. Missing trailing values become null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def documents(spark, rows):
    return table(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df, *column_names):
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: lit("clash") for name in column_names})


def read_sample_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


EDGE_CASE_DOCUMENTS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\r\n\x0b\x0c ", "en", ""),
    (9004, "one", None, "a"),
    (9005, "İstanbul K ẞ 漢字 🍵 a b c d \x00 \x1c e\u0085f", "xx", "b"),
    (9006, generate_text("long", 40_000), "en", "b"),
    (9007, generate_text("twice"), "en", "a"),
    (9007, generate_text("twice"), "en", "a"),
    (9007, generate_text("same id"), "en", None),
    (None, generate_text("no id"), "en", "a"),
    (None, generate_text("no id either"), "en", "b"),
    (-(2**62), generate_text("far id"), "en", "b"),
]
