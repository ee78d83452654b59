"""Jobs over a folder of tables: each reads whole tables and returns one row per document, item found or piece.

Spans and texts are summed up as digests here, so that results stay small; the operators
themselves return the spans and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import chat, collocations, decontaminate, exact_dedup, jaccard_join, licenses, line_dedup, packing, pii, quality, secrets, substring_dedup


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _joined(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    return [F.expr(f"cast(size(filter({spans}, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in kinds]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document; counts and digest cover the known formats, ``spans`` all finds."""
    found = pii.find_personal_data(_table(spark, root, "documents"))
    order = " ".join(f"when '{k}' then {i}" for i, k in enumerate(pii.KINDS))
    every = f"transform(array_sort(transform(concat(spans, more), x -> struct(case x.kind {order} end as o, x.start, x.end, x.kind))), x -> struct(x.kind, x.start, x.end))"
    return found.select("doc_id", *_counts("spans", pii.KINDS), F.sha2(_joined("spans"), 256).alias("base_sha256"), _joined(every).alias("spans"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document; counts and digest cover the base rules, ``spans`` all rules."""
    kinds = tuple(r.kind for r in secrets.BASE_RULES)
    base = f"filter(spans, x -> x.kind in {kinds})"
    return secrets.find_secrets(_table(spark, root, "documents")).select(
        "doc_id", *_counts("spans", kinds), F.sha2(_joined(base), 256).alias("base_sha256"), _joined("spans").alias("spans")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as pieces of training sequences."""
    return packing.pack(_table(spark, root, "documents"), word_tokenizer_file())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` (rows by turn) and sums up what can be read back from the result."""
    chats = chat.format_chats(chat.canonical_turns(chat.gather_turns(conversations), "conv_id"))
    read = chats.select("conv_id", "formatted", chat.read_turns("formatted").alias("turns"), chat.read_loss_text("formatted", "loss_mask").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, x -> concat(x.role, '\\n', x.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate(_table(spark, root, "documents"))


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, whose labels are for testing only."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    labels = _table(spark, root, "labels").where(~held_out())
    scored = quality.score_quality(_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names; ``score`` says how much the strictest restricts its use."""
    base = {label: [p for p, x in licenses.BASE_NOTICES.items() if x == label] for label in sorted(licenses.BASE_NOTICES.values())}
    held = F.array_compact(F.array(*[F.when(F.exists("places", lambda x: x["phrase"].isin(phrases)), F.lit(label)) for label, phrases in base.items()]))
    return licenses.find_licenses(_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(held, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))
