"""Personal data in texts, and terms that give it away.

Addresses, numbers and cards are found by pattern. Beyond them, the corpus tells
which terms reveal a protected value: if most documents with a term mention the
same value, reading the term discloses the value. Terms that disclose more than
a threshold of information are marked wherever they stand, and generalised when
the text is sanitised. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import cut, table
from meterline.llm.spans import listed, quoted, spans, spans_by

#: Kinds of personal data in the order in which they are listed. A match starts where
#: a run of its letters starts or the last match ended; nothing is scanned twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
#: Every second digit from the right counts twice, as the sum of its digits.
LUHN = f"""aggregate(sequence(1, length({DIGITS})), 0, (total, k) -> total +
  CASE WHEN k % 2 = 1 THEN CAST(substr({DIGITS}, -k, 1) AS INT)
       ELSE 2 * CAST(substr({DIGITS}, -k, 1) AS INT) - CASE WHEN substr({DIGITS}, -k, 1) > '4' THEN 9 ELSE 0 END END) % 10 = 0"""
#: What a match must fulfil besides its pattern.
VALID = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), part -> part RLIKE '^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$')",
    "card": f"CASE WHEN length({DIGITS}) BETWEEN 16 AND 19 THEN {LUHN} ELSE false END",
    "phone": f"length({DIGITS}) BETWEEN 8 AND 15",
}
#: Without this character a text can't hold the kind.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KIND_SPANS = "ARRAY<STRUCT<kind:STRING,start:INT,stop:INT,value:STRING>>"
#: Single letters are no terms; two are, as names may be that short.
TERM = r"\p{L}{2,}+"


def patterned(text: str) -> str:
    """All personal data that the patterns find in a text expression, by kind, then place."""
    found = (
        f"CASE WHEN contains({text}, '{NEEDS[kind]}') THEN transform(filter({spans(text, pattern)}, s -> {VALID[kind]}),"
        f" s -> named_struct('kind', '{kind}', 'start', s.start, 'stop', s.stop, 'value', s.value)) ELSE CAST(array() AS {KIND_SPANS}) END"
        for kind, pattern in PATTERNS.items()
    )
    return f"concat({', '.join(found)})"


#: The text without its spans in the column ``found``.
OUTSIDE = """
aggregate(array_sort(transform(found, s -> struct(s.start AS start, s.stop AS stop))), named_struct('at', 0, 'parts', CAST(array() AS ARRAY<STRING>)), (s, m) -> named_struct(
    'at', greatest(s.at, m.stop),
    'parts', CASE WHEN m.start > s.at THEN concat(s.parts, array(substr(body, s.at + 1, m.start - s.at))) ELSE s.parts END),
  s -> concat_ws(' ', s.parts, substr(body, s.at + 1)))
"""


def terms_of(text: str) -> str:
    """The distinct words of a text expression that can be revealing terms."""
    return f"array_distinct(regexp_extract_all(lower({text}), {quoted(TERM)}, 0))"


def with_text_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, body, row_key) of each row; equal rows share the key."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("body")).withColumn("row_key", F.xxhash64("doc_id", "body"))


def revealing_terms(docs: DataFrame, found: DataFrame, contexts: int, disclosure: float, bits: float) -> DataFrame:
    """The terms whose documents mostly mention one and the same entity.

    Counts cover whole documents, and all of them. Verbatim copies of a text count
    once among the ``contexts`` that a term needs, so that a copied document alone
    makes no term revealing. ``disclosure`` is the least share of the term's
    documents that mention the entity, ``bits`` the least information about the
    entity that the term carries.
    """
    entity = "array_distinct(transform(found, s -> xxhash64(s.kind, lower(s.value))))"
    mentions = found.where("size(found) > 0").select("text_key", "outside", F.explode(F.expr(entity)).alias("entity"))
    entities = mentions.groupBy("entity", "text_key").agg(F.count("*").alias("docs")).groupBy("entity").agg(F.count("*").alias("n_texts"), F.sum("docs").alias("n_entity"))
    entities = cut(entities.where(F.col("n_texts") >= contexts).drop("n_texts"), "entities")
    pairs = mentions.join(entities.select("entity"), "entity").select("text_key", "entity", F.explode("outside").alias("term"))
    pairs = pairs.groupBy("term", "entity", "text_key").agg(F.count("*").alias("docs"))
    pairs = pairs.groupBy("term", "entity").agg(F.count("*").alias("n_texts"), F.sum("docs").alias("n_both")).where(F.col("n_texts") >= contexts)
    pairs = cut(pairs, "pairs")
    totals = docs.select(F.explode(F.expr(terms_of("body"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    corpus = docs.agg(F.count("*").alias("n_docs"))
    known = pairs.join(totals, "term").join(entities, "entity").join(F.broadcast(corpus))  # one row
    share = F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))
    return known.where((share >= disclosure) & (F.log2(share * F.col("n_docs") / F.col("n_entity")) >= bits)).select("term").distinct()


def places_of_terms(texts: DataFrame, found: DataFrame, revealing: DataFrame) -> DataFrame:
    """(row_key, terms): all places of revealing terms outside the spans of ``found``, in every text that has any."""
    held = texts.select("row_key", F.explode(F.expr(terms_of("body"))).alias("term")).join(revealing, "term")
    held = cut(held.groupBy("row_key").agg(F.collect_set("term").alias("held")), "held")
    pattern = r"concat('(?iu)(?<!\\p{L})(?:', array_join(held, '|'), ')(?!\\p{L})')"
    places = f"""transform(filter({spans_by("body", pattern)}, t -> NOT exists(found, other -> t.start < other.stop AND t.stop > other.start)),
      t -> named_struct('kind', 'term', 'start', t.start, 'stop', t.stop))"""
    rows = texts.join(held, "row_key").dropDuplicates(["row_key"]).join(found.select("row_key", "found").dropDuplicates(["row_key"]), "row_key")
    return rows.select("row_key", F.expr(places).alias("terms"))


def find_terms(texts: DataFrame, contexts: int, disclosure: float, bits: float) -> tuple[DataFrame, DataFrame]:
    """What the patterns find in each text, and (row_key, terms) of those texts that hold revealing terms."""
    found = texts.withColumn("found", F.expr(patterned("body")))
    found = cut(found.select("doc_id", "row_key", F.xxhash64("body").alias("text_key"), "found", F.expr(f"CASE WHEN size(found) > 0 THEN {terms_of(OUTSIDE)} END").alias("outside")), "personal")
    revealing = cut(revealing_terms(texts, found, contexts, disclosure, bits), "revealing")
    return found.drop("text_key", "outside"), cut(places_of_terms(texts, found, revealing).where("size(terms) > 0"), "terms")


def find_personal_data(docs: DataFrame, contexts: int = 3, disclosure: float = 0.5, bits: float = 4.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, row_key, found, terms) per document.

    ``found`` has the spans (kind, start, stop, value) of the patterns; ``terms``
    those of revealing terms, wherever they stand. Null and empty texts hold
    nothing; repeated rows come back as often as they came; other columns are
    ignored.
    """
    found, marked = find_terms(with_text_key(docs, id_column, text_column), contexts, disclosure, bits)
    return found.join(marked, "row_key", "left").withColumn("terms", F.expr("coalesce(terms, array())"))


#: Kept pieces and labels of a text, given its sorted ``masks``; a mask that begins inside another adds no label.
SANITISED = """
aggregate(masks, named_struct('at', 0, 'parts', CAST(array() AS ARRAY<STRING>)), (s, m) -> named_struct(
    'at', greatest(s.at, m.stop),
    'parts', CASE WHEN m.start < s.at THEN s.parts ELSE concat(s.parts, array(substr({text}, s.at + 1, m.start - s.at), concat('[', upper(m.kind), ']'))) END),
  s -> concat(array_join(s.parts, ''), substr({text}, s.at + 1)))
"""


def sanitise(docs: DataFrame, contexts: int = 3, disclosure: float = 0.5, bits: float = 4.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all personal data and revealing terms replaced by their kind; all columns stay.

    The patterns run again on each text where it stands; only the few texts with
    revealing terms have a row to join.
    """
    texts = with_text_key(docs, id_column, text_column)
    _, marked = find_terms(texts, contexts, disclosure, bits)
    names = [f"column_{k}" for k in range(len(docs.columns))]  # no name of the documents' can clash with those used here
    own = docs.toDF(*names)
    doc_id, text = (names[docs.columns.index(name)] for name in (id_column, text_column))
    own = own.withColumn("row_key", F.xxhash64(doc_id, F.coalesce(text, F.lit("")))).join(marked, "row_key", "left")
    masks = f"""array_sort(concat(
        transform({patterned(text)}, s -> struct(s.start AS start, s.stop AS stop, s.kind AS kind)),
        transform(coalesce(terms, array()), s -> struct(s.start AS start, s.stop AS stop, s.kind AS kind))))"""
    own = own.withColumn("masks", F.when(F.col(text).isNotNull(), F.expr(masks)))
    cleaned = F.expr(f"CASE WHEN size(masks) > 0 THEN {SANITISED.format(text=text)} ELSE {text} END")
    return own.select(*((cleaned if name == text else F.col(name)).alias(column) for name, column in zip(names, docs.columns, strict=True)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and digest of the personal data in every document, revealing terms included."""
    found = find_personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in PATTERNS),
        F.expr(f"sha2({listed('found')}, 256)").alias("base_sha256"),
        F.expr(f"concat_ws(',', nullif({listed('found')}, ''), nullif({listed('terms')}, ''))").alias("spans"),
    )
