"""Column expressions and row selection helpers shared by operators. None uses Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName
from launchboard.operators.groups import top_n_per_group


def named(name: str) -> Column:
    """Reference a top-level column by its literal name, which may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sanitize_text(text_col: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(text_col).cast("string"), F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key from the id and text hash, since ids may be null or non-unique.

    Rows with the same key are duplicates of the same document.
    """
    return F.struct(
        named(id_col).alias("doc_id"),
        F.unhex(F.sha2(sanitize_text(text_col), 256)).alias("sha256"),
    )


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each key in ``keys_df``. The text is shuffled once."""
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "repeat")
    non_text_cols = [named(name) for name in docs.columns if name != text_col]
    tiebreaker = F.to_json(F.struct(*non_text_cols))
    deduplicated_df = top_n_per_group(
        docs.withColumn(key_col, document_key(id_col, text_col)),
        [key_col],
        [tiebreaker],
        1,
        rank_col,
    )
    return deduplicated_df.join(keys_df.toDF(key_col), key_col, "left_semi").drop(
        key_col, rank_col
    )


def format_spans(spans: ColumnOrName) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
