"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc doc_key text_key data score fingerprint spans secrets start size group hash item count"
    " owner label key host path rule verdict probe page shard"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = "ba ke lo mi nu ra se ti vo za an er ül é ño sch".split()
    text, separator = "", ". "
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        text += word.capitalize() if "." in separator else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 2])[0]
        text += separator
    return text.rstrip(" ,.\n") + "."


def make_df(spark, rows, **types: str) -> DataFrame:
    """Build a DataFrame from tuples. `types` maps column names to Arrow type names."""
    columns = list(zip(*rows)) or [()] * len(types)
    table = pa.table(
        {name: pa.array(c, dtype) for (name, dtype), c in zip(types.items(), columns)}
    )
    return spark.createDataFrame(table)


def documents(spark, rows) -> DataFrame:
    """Build a `documents` DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return make_df(
        spark, rows_with_source, doc_id="int64", text="str", source="str"
    ).select(
        "doc_id",
        "text",
        F.lit(None).cast("string").alias("lang"),
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, short and very long texts; null, negative and duplicate ids; and a
    duplicate row.
    """
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, "one"),
        (905, "日本語 😀 \x00 İß"),
        (-906, generate_prose(906, 45_000)),
        (None, generate_prose(907, 60)),
        (None, generate_prose(908, 60)),
        (909, generate_prose(909, 60)),
        (909, generate_prose(909, 60)),
        (910, generate_prose(910, 60)),
        (910, generate_prose(911, 60)),
    ]


def read_stored_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset's Parquet table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
