"""Detection of personal data with high-recall patterns and boosted trees.

Patterns propose spans, which may overlap: four strict kinds, and two loose ones for numbers with
separators and for disguised mail addresses. A strict span that passes the check of its kind (digit
counts, Luhn sum, address range) is always reported.

Loose spans are judged by gradient-boosted trees. They learn personal data from valid strict spans,
rewritten the way people write them loosely: a phone number without its plus sign, a card number with
dots, an address with "(at)". They learn ordinary numbers from the loose numbers that no word nearby
calls a contact, and from dates. The threshold is the lowest with the wanted precision on texts kept
apart, so a way of writing that ordinary numbers share is not reported.

Everything runs as built-in expressions. A span's place follows from the lengths of the matches
and of the texts between them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkstone.llm.tables import documents, keyed, saved

# Repetitions are possessive and start where a run starts, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}+[0-9]){7,}+",
    "mailbox": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]++)++(?<=[A-Za-z]{2})",
}
STRICT = ["email", "ip", "card", "phone"]
# What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9]", "phone": "\\+[0-9]", "number": "[0-9]", "mailbox": "[\\[(]at[\\])]"}
CONTACT_WORDS = r"\b(e?mail|contact|write|call|ring|reach|(tele|cell)?phone|tel|mobile|fax|card|visa|account)\b"
DATE = r"^([0-9]{4}[. -][0-9]{2}[. -][0-9]{2}|[0-9]{2}[. -][0-9]{2}[. -][0-9]{4})$"
FEATURES = ["length", "digits", "letters", "marks", "dots", "groups", "first", "dated", "has_at", "luhn", "named", "joined"]
PRECISION = 0.98


def _hits(kind: str) -> Column:
    """Matches with the text around them; ``gaps`` are the texts between matches."""
    gaps, found = F.col(f"gaps_{kind}"), F.col(f"found_{kind}")
    one = lambda i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), F.get(found, i).alias("hit"),
        F.right(F.get(gaps, i), F.lit(24)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
    )
    return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(0), F.size(found) - 1), one)).otherwise(F.array())


def with_numerals(spans: DataFrame) -> DataFrame:
    """Add the digits of each ``hit`` as ``numerals``, and whether they pass the Luhn check."""
    # Every second digit from the right counts double, less 9 if that exceeds 9.
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    numbers = F.transform(F.filter(F.split(F.reverse("numerals"), ""), lambda d: d != ""), lambda d: d.cast("int"))
    luhn = F.aggregate(F.transform(numbers, doubled), F.lit(0), lambda a, b: a + b) % 10 == 0
    return spans.withColumn("numerals", F.regexp_replace("hit", "[^0-9]", "")).withColumn("luhn", (F.col("numerals") != "") & luhn)


def candidates(docs: DataFrame) -> DataFrame:
    """All proposed spans; a document without any has one row without a kind.

    ``sure`` marks strict spans that pass their check, ``apart`` loose spans that touch none of these.
    """
    texts = keyed(docs).withColumn("row", F.monotonically_increasing_id())
    for kind, pattern in PATTERNS.items():
        hint = F.col("text").rlike(HINTS[kind])
        texts = texts.withColumn(f"found_{kind}", F.when(hint, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array()))
        texts = texts.withColumn(f"gaps_{kind}", F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern, -1)))
    hits = F.flatten(F.array(*[_hits(kind) for kind in PATTERNS]))
    spans = texts.select("row", "doc_id", "text_hash", F.explode_outer(hits).alias("h")).select("row", "doc_id", "text_hash", "h.*")

    # Both windows below are computed on the rows as this shuffle leaves them.
    spans = spans.repartition("row")
    upto = Window.partitionBy("row", "kind").orderBy("i")
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(upto).cast("int"))
    spans = with_numerals(spans.withColumn("start", F.col("end") - F.length("hit")))
    size = F.length("numerals")
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    sure = (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("hit").rlike(rf"^{part}(\.{part}){{3}}$"))
        .when(F.col("kind") == "card", size.between(12, 19) & F.col("luhn"))
        .when(F.col("kind") == "phone", size.between(9, 15))
        .otherwise(False)
    )
    spans = spans.withColumn("sure", sure)
    before = F.max(F.expr("if(sure, end, null)")).over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))
    behind = F.expr("lead(if(sure, start, null)) ignore nulls over (partition by row order by start, end)")
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(behind >= F.col("end"), F.lit(True))
    apart = free & F.col("kind").isNotNull() & ~F.col("kind").isin(STRICT)
    return spans.select("row", "doc_id", "text_hash", "kind", "start", "end", "hit", "before", "after", "sure", apart.alias("apart"))


def with_features(spans: DataFrame) -> DataFrame:
    """Describe the format of each span and what stands around it."""
    count = lambda unwanted: F.length(F.regexp_replace("hit", unwanted, ""))
    features = {
        "length": F.length("hit"), "digits": F.length("numerals"), "letters": count("[^A-Za-z]"), "marks": count("[A-Za-z0-9]"),
        "dots": count("[^.]"), "groups": F.length(F.regexp_replace(F.regexp_replace("hit", "[^A-Za-z0-9]+", " "), "[A-Za-z0-9]", "")),
        "first": F.length(F.regexp_extract("hit", "^[^0-9]*([0-9]*)", 1)), "dated": F.col("hit").rlike(DATE),
        "has_at": F.col("hit").rlike("[\\[(]at[\\])]"), "luhn": F.col("luhn"), "named": F.lower("before").rlike(CONTACT_WORDS),
        "joined": F.col("before").rlike("[A-Za-z0-9]$") | F.col("after").rlike("^[A-Za-z0-9]"),
    }
    return with_numerals(spans).withColumns({name: value.cast("double") for name, value in features.items()})


def training_spans(spans: DataFrame) -> DataFrame:
    """All loosely written personal data (``label`` 1) and ordinary numbers (0)."""
    loosely = (
        F.when(F.col("kind") == "email", F.regexp_replace("hit", "@", " (at) "))
        .when(F.col("kind") == "phone", F.expr("substring(hit, 2)"))
        .when(F.col("kind") == "card", F.translate("hit", " -", ".."))
    )
    personal = spans.where("sure and kind != 'ip'").withColumn("hit", loosely)
    unnamed = ~F.lower("before").rlike(CONTACT_WORDS) | F.col("hit").rlike(DATE)
    ordinary = spans.where(F.col("apart") & (F.col("kind") == "number") & unnamed)
    return personal.withColumn("label", F.lit(1.0)).unionByName(ordinary.withColumn("label", F.lit(0.0)))


def lessons(spans: DataFrame) -> DataFrame:
    """What the trees learn from: each distinct description of the training spans once, with the number of
    spans that it stands for as ``weight``. Equal texts are in the same ``fold``."""
    fold = F.pmod(F.xxhash64("text_hash"), F.lit(5)).alias("fold")
    return with_features(training_spans(spans)).groupBy(fold, "label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))


def accepted(spans: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Loose spans that the trees take for personal data."""
    loose = spans.where("apart")
    known = saved(lessons(spans), "personal-lessons")
    if known.where("fold > 0").select("label").distinct().count() < 2:
        return loose.limit(0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, featuresCol="features", labelCol="label", weightCol="weight")
    model = trees.fit(vectors.transform(known.where("fold > 0")))

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(vectors.transform(rows)).withColumn("chance", F.round(vector_to_array("probability")[1], 2))

    counts = F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")
    steps = scored(known.where("fold = 0")).groupBy("chance").agg(*counts).collect()
    right = n = 0
    threshold = None
    for step in sorted(steps, key=lambda s: -s["chance"]):
        right, n = right + step["right"], n + step["n"]
        if right >= precision * n:
            threshold = step["chance"]
    if threshold is None:
        return loose.limit(0)
    return scored(with_features(loose)).where(F.col("chance") >= max(threshold, 0.5)).select(*spans.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text.

    Returns one row per document row: ``doc_id``, ``text_hash`` and ``spans``, an array of (start,
    place, kind, end) in characters, end exclusive, sorted by start and kind. Accepted loose spans that
    touch a strict one are left out. Null and empty texts have no spans.
    """
    spans = saved(candidates(docs), "personal-spans")
    kinds = F.array(*[F.lit(k) for k in PATTERNS])
    span = F.struct("start", F.array_position(kinds, F.col("kind")).alias("place"), "kind", "end")
    chosen = spans.where("sure").unionByName(accepted(spans)).select("row", span.alias("span"))
    rows = spans.select("row", "doc_id", "text_hash").distinct()
    found = rows.join(chosen, "row", "left").groupBy("row", "doc_id", "text_hash").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return found.drop("row")


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the strict spans, and all spans."""
    found = find_personal_data(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    strict = F.filter("spans", lambda s: s["place"] <= len(STRICT))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in STRICT],
        F.sha2(spans_text(strict), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )
