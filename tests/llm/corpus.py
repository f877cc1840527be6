"""Small test corpora. All texts, insults and addresses are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti va ze".split(),
    "bb": "brö ch schü äng werk pf ung eit".split(),
    "cc": "да не по ло ми стр ую ых".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label row verdict node key fingerprint component_id item_id ids start length count "
    "turn size first n_rows language content topic part stretch serial"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random text in sentences of ten words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Rows may omit trailing columns."""
    return table(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def labels(spark: SparkSession, rows: list[tuple], label_col: str) -> DataFrame:
    """Create a labels DataFrame from `(doc_id, label)` tuples."""
    return table(spark, rows, pa.schema({"doc_id": pa.int64(), label_col: pa.int32()}))


def make_benchmark(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a benchmark DataFrame from `(item_id, text)` tuples."""
    return table(spark, rows, pa.schema({"item_id": pa.int64(), "text": pa.string()}))


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "s", 0),
    (3, " \t\n", "aa", None, 3),
    (4, "12 + 34 = 46!", "bb", "s", -5),
    (5, generate_text(5, 400_000), "aa", "s", None),
    (6, generate_text(6, 50, "bb"), "bb", "s", 300),
    (6, generate_text(6, 50, "bb"), "bb", "s", 300),
    (7, generate_text(6, 50, "bb"), None, "t", 300),
    (
        -8,
        "İstanbul ǅ J\u030c ẞ 漢字。🙂\x00\u00a0\u2028 <|endoftext|> " + "x" * 3_000,
        "aa",
        "t",
        9,
    ),
    (None, generate_text(9, 40), "aa", "t", 200),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicates and conflicting columns."""
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`."""
    return {row["doc_id"]: row for row in df.collect()}
