"""Intermediate tables in the cluster's shared folder.

Writing a table once and reading it back cuts lineage, keeps column pruning,
gives later joins a measured size, and survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillbook.llm.textblocks import in_blocks
from tillbook.llm.textbytes import BLOCK_BYTES
from tillbook.session import shared_work_dir


#: Rows of a narrow table that one file holds well.
FILE_ROWS = 500_000


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """The same rows, written as Parquet under the shared checkpoint folder and read back.

    For a narrow table of about ``rows`` rows, the number of files follows from it.
    """
    path = shared_work_dir(df.sparkSession, "llm", name)
    if rows is not None:
        df = df.coalesce(rows // FILE_ROWS + 1)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(documents: DataFrame, doc_id: str, text: str, size: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The written table of blocks (block, doc_ids, offsets, data) of about ``size`` bytes, and the bytes of all texts."""
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    blocks = stored(documents.mapInArrow(
        in_blocks(size), f"block bigint, doc_ids array<{id_type}>, offsets array<bigint>, data binary"), "text-blocks")
    return blocks, blocks.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
