"""Secrets in source texts, told from examples by who owns them.

Candidates are found by pattern. A real credential belongs to one owner, while
an example is copied widely, so the hash of every candidate is counted over
distinct repositories and owners of the whole corpus. Random-looking tokens
without a tell-tale name count as secrets only if they stay with few owners.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import cut, table
from meterline.llm.spans import listed, quoted, spans

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
#: Kinds of secrets in the order in which they are listed.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
#: Long tokens of letters and digits that look random, and what they must contain.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
RANDOM = "s.value RLIKE '[a-z]' AND s.value RLIKE '[A-Z]' AND s.value RLIKE '[0-9].*[0-9].*[0-9]'"


def candidates(text: str) -> str:
    """All candidates (kind, start, stop, hash) in a text expression; ``hash`` stands for the secret value."""
    secret = f"regexp_extract(s.value, {quoted(ASSIGNED)}, 1)"
    entry = "s -> named_struct('kind', '{}', 'start', s.start, 'stop', s.stop, 'hash', xxhash64({}))"
    assigned = f"transform(filter({spans(text, PATTERNS['assign'])}, s -> length({secret}) >= 6), {entry.format('assign', secret)})"
    others = (f"transform({spans(text, PATTERNS[kind])}, {entry.format(kind, 's.value')})" for kind in ("access", "hex"))
    tokens = f"transform(filter({spans(text, TOKEN)}, s -> {RANDOM}), {entry.format('token', 's.value')})"
    return f"concat({assigned}, {', '.join(others)}, {tokens})"


#: The secrets that a pattern names.
NAMED = "filter(found, s -> s.kind <> 'token')"
#: Spans in the order of their places, then of their kinds.
ORDER = """array_sort({}, (a, b) -> CAST(CASE WHEN a.start <> b.start THEN a.start - b.start
  ELSE array_position(array('assign', 'access', 'hex', 'token'), a.kind) - array_position(array('assign', 'access', 'hex', 'token'), b.kind) END AS INT))"""


def find_secrets(docs: DataFrame, owners: int = 1, repositories: int = 3, id_column: str = "doc_id", text_column: str = "text", repository_column: str = "source", owner_column: str = "source") -> DataFrame:
    """One row (doc_id, found) per document with its secrets (kind, start, stop, live) in order.

    ``live`` is true if the value stays with at most so many owners and
    repositories over the whole corpus. A random-looking token counts only if it
    is live and no other secret covers it; secrets that a pattern names always
    count. Null and empty texts hold none, a null owner or repository counts as
    one of its own, repeated rows come back as often as they came, and other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"), F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"), text.alias("body"))
    found = cut(found.select("doc_id", "repository", "owner", F.xxhash64("doc_id", "repository", "owner", "body").alias("row_key"), F.expr(candidates("body")).alias("candidates")), "candidates")
    seen = found.where("size(candidates) > 0").select("row_key", "repository", "owner", F.explode("candidates").alias("c")).select("row_key", "repository", "owner", "c.*")
    holders = seen.groupBy("hash", "repository", "owner").agg(F.lit(1).alias("one"))
    ownership = cut(holders.groupBy("hash").agg(F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners")), "ownership")
    live = ownership.where((F.col("n_owners") <= owners) & (F.col("n_repositories") <= repositories)).select("hash")
    marked = seen.select("row_key", "hash").distinct().join(live, "hash").groupBy("row_key").agg(F.collect_set("hash").alias("live"))
    result = found.join(cut(marked, "live"), "row_key", "left")
    entries = F.expr("transform(candidates, c -> named_struct('kind', c.kind, 'start', c.start, 'stop', c.stop, 'live', coalesce(array_contains(live, c.hash), false)))")
    named = "c.kind <> 'token' OR (c.live AND NOT exists(entries, o -> o.kind <> 'token' AND o.start < c.stop AND o.stop > c.start))"
    return result.withColumn("entries", entries).select("doc_id", F.expr(ORDER.format(f"filter(entries, c -> {named})")).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and digest of the secrets in every document; each source is a repository and its own owner."""
    found = find_secrets(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in PATTERNS),
        F.expr(f"sha2({listed(NAMED)}, 256)").alias("base_sha256"),
        F.expr(listed("found")).alias("spans"),
        F.expr("CAST(size(filter(found, s -> s.live)) AS BIGINT)").alias("n_live"),
    )
