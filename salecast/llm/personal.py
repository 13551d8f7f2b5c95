"""Personal data: e-mail and IP addresses, card and phone numbers, as spans of each text.

Some spans are certain: they have a fixed form, and where there is one, their check digit
or range holds.  Generators with looser forms then propose further, overlapping spans, such
as a phone number without its country code or an address that spells out "at".  Boosted
trees judge each proposal by its format and by the text around it.  They learn from the
certain spans: proposals that coincide with one are examples, proposals of a similar look
that failed the check are counter-examples.  A threshold calibrated on texts that the trees
have not seen selects what is added, and of overlapping proposals the likeliest stays.

Everything runs as DataFrame expressions and JVM learners; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed, let, read_table

KINDS = ("email", "ip", "card", "phone")
# A match can start only where a run of its characters starts, or where the last one ended.
# That, and never giving back characters, keeps the search linear in the length of a text.
CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]{1,63}+"
             r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]{1,63}+){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?<![0-9][\x20.-])[0-9](?:[\x20.-]?[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){7,14}+(?![0-9A-Za-z])",
}
CONTEXT = 24
# Share of the selected proposals that must be certain spans.
PRECISION = 0.95
TREES, DEPTH = 20, 3
# Proposals per leaf, at least.
LEAF_ROWS = 20


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits' check sum holds: every second from the right is doubled."""
    def total(digits: Column) -> Column:
        def value(digit: Column, place: Column) -> Column:
            doubled = digit.cast("int") * (1 + place % 2)
            return doubled - F.when(doubled > 9, 9).otherwise(0)
        return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)
    return total(F.filter(F.split(F.reverse(_digits(text)), ""), lambda d: d != "")) % 10 == 0


def _holds(kind: Column, match: Column) -> Column:
    """Whether a match of a certain form also has the right numbers in it."""
    parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
    in_range = F.forall(parts, lambda part: (F.length(part) <= 3) & (part.try_cast("int") <= 255))
    return (F.when(kind == "ip", in_range).when(kind == "card", _luhn(match))
            .when(kind == "phone", F.length(_digits(match)).between(8, 15)).otherwise(True))


def find_spans(documents: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Non-overlapping matches per kind: id, kind, match, start and end, and the text around.

    A text's matches and the pieces between them add up to the text, so positions are
    running sums; they count code points, and the end is exclusive.
    """
    def matches(kind: str, pattern: str) -> Column:
        def parts(found: Column) -> Column:
            def with_pieces(pieces: Column) -> Column:
                return F.transform(found, lambda match, at: F.struct(
                    F.lit(kind).alias("kind"), at.alias("at"), match.alias("match"),
                    F.length(F.get(pieces, at)).cast("long").alias("gap"),
                    F.right(F.get(pieces, at), F.lit(CONTEXT)).alias("before"),
                    F.left(F.get(pieces, at + 1), F.lit(CONTEXT)).alias("after")))
            return F.when(F.size(found) > 0, let(F.split("text", pattern, -1), with_pieces))
        return let(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), parts)

    every = F.flatten(F.array_compact(F.array(*[matches(k, p) for k, p in patterns.items()])))
    rows = documents.select("id", F.inline(every))
    upto = Window.partitionBy("id", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(upto)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
            .drop("at", "gap"))


def _features() -> dict[str, Column]:
    """Format of a proposal and the characters and words next to it.

    What makes a span certain, such as a phone number's plus sign, is left out: the trees
    would learn nothing else.
    """
    match, before, after = F.col("match"), F.col("before"), F.col("after")
    features = {f"is_{kind}": F.col("kind") == kind for kind in KINDS}
    features |= {
        "length": F.length(match), "digits": F.length(_digits(match)),
        "letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
        "spaces": F.length(match) - F.length(F.translate(match, " ", "")),
        "dots": F.length(match) - F.length(F.translate(match, ".", "")),
        "dashes": F.length(match) - F.length(F.translate(match, "-", "")),
        "has_bracket": match.contains("("), "has_at": match.contains("@"),
        "different": F.size(F.array_distinct(F.split(match, ""))),
        "after_letter": before.rlike(r"[\p{L}_]$"), "after_mark": before.rlike(r"[^\p{L}\p{N}\s]$"),
        "before_letter": after.rlike(r"^[\p{L}_]"), "before_mark": after.rlike(r"^[^\p{L}\p{N}\s]"),
        "after_quote": before.rlike("[\"'=:]\\s?$"), "after_number": before.rlike(r"[0-9]\W{0,2}$"),
        "near_contact": before.rlike(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|e-?mail|contact|write)\w*\W*$"),
        "near_payment": before.rlike(r"(?i)\b(?:card|visa|credit|pay|account)\w*\W*$"),
        "near_code": before.rlike(r"(?i)\b(?:id|no|nr|order|isbn|version|token|key|ref)\w*\W*$"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _judged(proposals: DataFrame) -> DataFrame | None:
    """Proposals that pass the calibrated threshold, with their score; None if nothing can be learnt.

    Each half of the texts is judged by trees that learnt from all proposals of the other
    half, so that a proposal can't speak against itself.  The threshold counts all proposals.
    """
    features = _features()
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    table = checkpointed(VectorAssembler(inputCols=list(features), outputCol="features").transform(
        proposals.withColumns(features))
        .select("id", "kind", "start", "end", "label", "features", half.alias("half")))
    models = []
    for number in range(2):
        others = table.filter(F.col("half") != number)
        if others.select("label").distinct().count() < 2:
            return None
        models.append(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAF_ROWS, seed=0)
                      .fit(others))

    parts = [model.transform(table.filter(F.col("half") == number)) for number, model in enumerate(models)]
    scored = parts[0].unionByName(parts[1]).withColumn(
        "score", F.round(vector_to_array(F.col("probability"))[1], 3))

    # At most a thousand different scores.
    curve = (scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("label").alias("all"))
             .orderBy(F.desc("score")).collect())
    threshold, right, selected = None, 0, 0
    for row in curve:
        right, selected = right + row.right, selected + row["all"]
        if right >= PRECISION * selected:
            threshold = row.score
    if threshold is None:
        return None
    return scored.filter(F.col("score") >= threshold)


def _best_of_overlapping(spans: DataFrame) -> DataFrame:
    """Of each run of overlapping spans of a text the one with the highest score."""
    before = Window.partitionBy("id").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("id").orderBy("start", "end", "kind")
    opens = F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True))
    runs = spans.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(upto))
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("score", -F.col("start"), "end", "kind"))
    return runs.groupBy("id", "run").agg(best.alias("span")).select("id", "span.*")


def personal_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data found: id, kind, start, end and whether the span is certain.

    Null and empty texts have none.  Without certain spans, or without counter-examples,
    there is nothing to learn from and nothing is added.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text <> ''")
    certain = checkpointed(find_spans(texts, CERTAIN).filter(_holds(F.col("kind"), F.col("match")))
                           .select("id", "kind", "start", "end", F.lit(True).alias("certain")))
    known = certain.select("id", F.col("start").alias("from"), F.col("end").alias("to"), F.col("kind").alias("as"))
    touching = (known["id"] == F.col("p.id")) & (F.col("from") < F.col("p.end")) & (F.col("to") > F.col("p.start"))
    exact = (F.col("as") == F.col("kind")) & (F.col("from") == F.col("start")) & (F.col("to") == F.col("end"))
    proposals = checkpointed(
        find_spans(texts, PROPOSED).alias("p").join(known, touching, "left")
        .groupBy("p.id", "p.kind", "p.start", "p.end", "match", "before", "after")
        .agg(F.max(F.coalesce(exact, F.lit(False)).cast("double")).alias("label"),
             F.count("from").alias("touches")))
    # A proposal that only touches a certain span is neither an example nor new.
    fresh = proposals.filter("touches = 0 OR label = 1")
    judged = _judged(fresh)
    if judged is None:
        return certain
    added = _best_of_overlapping(judged.filter("label = 0"))
    return certain.unionByName(added.withColumn("certain", F.lit(False)))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the certain spans of every document, and all its spans."""
    documents = read_table(spark, sf_dir, "documents")
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(kind.alias("order"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("text"))

    def joined(only: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.when(only, span))), lambda s: s["text"]), ",")

    found = personal_spans(documents).groupBy("id").agg(
        *[F.count_if(F.col("certain") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        joined(F.col("certain")).alias("base"), joined(F.lit(True)).alias("spans"))
    return documents.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))
