"""Finding personal data: strict rules, and boosted trees for what they miss.

Strict patterns with their checks find addresses, card and phone numbers in standard form. Wider
patterns also propose spans that merely look like them: spelled-out mail addresses, phone numbers
without country code, short IPv6 addresses, card numbers in unusual groups. Gradient-boosted trees score each proposal
by its format and the words around it, and a threshold per kind, calibrated on held-out examples,
selects those to redact too. Spans of the strict rules always stay.
"""

from __future__ import annotations

import random
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.llm.texts import bind, documents, stored, whole

KINDS = ["email", "ip", "card", "phone"]
#: Maximal matches from the left. Possessive repeats and the tests of what comes before keep the
#: search linear in long runs of letters or digits.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GROUP = "[0-9A-Fa-f]{1,4}"
GROUPS = f"{GROUP}(?::{GROUP}){{0,6}}"
#: Forms that may be personal data. They may overlap; the trees decide.
WIDE = [
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: ?[\[({] ?at ?[\])}] ?| at )[A-Za-z0-9-]{1,63}"
              r"(?:(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)[A-Za-z0-9-]{2,63}){1,4}"),
    ("ip", rf"(?<![0-9A-Za-z:.])(?:(?:{GROUP}:){{7}}{GROUP}|{GROUPS}::(?:{GROUPS})?|::{GROUPS})(?![0-9A-Za-z:])"),
    ("card", r"(?<![0-9])[0-9]{4}([ ._/-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?(?![0-9])"),
    ("phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9+])\(?0[0-9]{1,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])"),
    ("phone", r"(?<![0-9+])\(?[0-9](?:(?:[ ./-]|\)[ -]?| ?\()?[0-9]){6,14}(?![0-9])"),
]
#: What a text must contain for a pattern to be worth trying.
NEEDS = {"email": "@", "phone": "+"}
CONTEXT = 40
#: So many matches of a pattern reach over the context at least: none has fewer than three characters.
NEAR = 14
#: Words near a span that speak for or against each kind.
HINTS = {
    "about_mail": "mail|contact|write|reach|send", "about_phone": "phone|call|tel|mobile|fax|dial|text me",
    "about_card": "card|visa|master|amex|paid|pay|debit|credit", "about_host": "server|host|login|client|visitor|from ip",
    "about_things": "order|isbn|invoice|version|part|serial|item|ref|ticket|page|batch|model|look|shop|meet|read",
}
#: Chance that other spans of the same form stand around an example, as in a list.
LISTED = 0.3
#: Least share of selected spans that are personal data, on held-out examples.
PRECISION = 0.98


def matches(text: Column, pattern: str, context: bool) -> Column:
    """Every match with the length of the text since the last one and, with ``context``, what
    stands before and after it in the text, other matches included."""
    between = F.transform(F.split(text, pattern), lambda part: F.struct(
        F.length(part).cast("long").alias("gap"), F.right(part, F.lit(CONTEXT)).alias("tail"), F.left(part, F.lit(CONTEXT)).alias("head")))
    found = F.regexp_extract_all(text, F.lit(pattern), 0)

    def placed(both: Column) -> Column:
        between, spans = both["between"], both["spans"]
        ends = F.transform(spans, lambda span, i: F.right(F.concat(F.get(between, i)["tail"], span), F.lit(CONTEXT)))
        starts = F.transform(spans, lambda span, i: F.left(F.concat(span, F.get(between, i + 1)["head"]), F.lit(CONTEXT)))

        def listed(sides: Column | None) -> Column:
            def match(span: Column, i: Column) -> Column:
                before = after = F.lit(None).cast("string")
                if sides is not None:
                    earlier = F.slice(sides["ends"], F.greatest(i - NEAR, F.lit(0)) + 1, F.least(i, F.lit(NEAR)))
                    before = F.right(F.concat(F.array_join(earlier, ""), F.get(between, i)["tail"]), F.lit(CONTEXT))
                    later = F.slice(sides["starts"], i + 2, F.lit(NEAR))
                    after = F.left(F.concat(F.get(between, i + 1)["head"], F.array_join(later, "")), F.lit(CONTEXT))
                return F.struct(i.alias("n"), F.get(between, i)["gap"].alias("gap"), span.alias("span"),
                                before.alias("before"), after.alias("after"))
            return F.transform(spans, match)
        return bind(F.struct(ends.alias("ends"), starts.alias("starts")), listed) if context else listed(None)
    return bind(F.struct(between.alias("between"), found.alias("spans")), placed)


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the checksum of card numbers."""
    def worth(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    each = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0)
    return F.aggregate(F.transform(each, worth), F.lit(0), add) % 10 == 0


def is_valid(kind: Column, span: Column) -> Column:
    """The strict rules' checks on a whole match."""
    small = F.forall(F.split(span, r"\."), lambda part: bind(F.regexp_replace(part, "^0+", ""), lambda p: (
        F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
    return (F.when(kind == "ip", small).when(kind == "card", luhn(digits(span)))
            .when(kind == "phone", F.length(digits(span)).between(10, 15)).otherwise(True))


def matched(docs: DataFrame, text: str) -> DataFrame:
    """``row``, ``doc`` (the other columns) and ``lists``, the matches of every pattern."""
    def every(form: int, kind: str, pattern: str) -> Column:
        strict = form < len(STRICT)
        worth = F.contains("text", F.lit(NEEDS[kind])) if strict and kind in NEEDS else F.col("text").rlike(pattern)
        return F.struct(F.lit(form).alias("form"), F.lit(kind).alias("kind"), F.lit(strict).alias("strict"),
                        F.when(worth, matches(F.col("text"), pattern, not strict)).alias("found"))

    rest = [c for c in docs.columns if c != text]
    lists = F.array(*[every(form, *rule) for form, rule in enumerate([*STRICT.items(), *WIDE])])
    return docs.select(F.struct(*rest, F.lit(None).alias("_")).alias("doc"), whole(text).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc", F.filter(lists, lambda l: F.size(l["found"]) > 0).alias("lists"))


def proposals(rows: DataFrame) -> DataFrame:
    """One row per match, with its place in the text."""
    each = rows.select("row", F.explode("lists").alias("list")).select(
        "row", "list.form", "list.kind", "list.strict", F.explode("list.found").alias("match")).select(
        "row", "form", "kind", "strict", "match.*")
    so_far = Window.partitionBy("row", "form").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("span").cast("long")
    return each.withColumn("end", F.sum(F.col("gap") + size).over(so_far)).withColumn("start", F.col("end") - size)


def features(spans: DataFrame) -> DataFrame:
    """``spans`` (``kind``, ``span``, ``before``, ``after``) with the vector that the trees see."""
    near = F.lower(F.concat("before", F.lit(" "), "after"))

    def count(kept: str) -> Column:
        return F.length(F.regexp_replace("span", f"[^{kept}]", ""))
    seen = [F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")), F.length("span"),
            count("0-9"), count("A-Za-z"), count(r"\x20._/:-"), count(r"()\[\]{}"),
            luhn(digits(F.col("span"))), F.col("span").rlike("dot"),
            F.col("before").rlike("[A-Za-z0-9#]$"), F.col("before").rlike("[:=] ?$"),
            F.col("span").rlike(r"^\(?0"), F.col("span").rlike(r"^(19|20)[0-9]{2}[ ./-]|[ ./-](19|20)[0-9]{2}$"),
            *[near.rlike(words) for words in HINTS.values()]]
    return spans.withColumn("features", array_to_vector(F.array(*[c.cast("double") for c in seen])))


#: Made-up labelled findings for training: kind, whether it is personal data, forms (# stands for
#: a digit) and what may stand before them. No real person's data is among them.
EXAMPLES = [
    ("email", 1, ["ann.lee [at] mail#.example.com", "bo (at) post.example.org", "kim## at example.net",
                  "j.doe at mail dot example dot com", "sales# [at] shop# [dot] example"],
     ["write to ", "contact: ", "mail me, ", "reach us by mail: ", "send it to ", ""]),
    ("email", 0, ["meet at example.com", "look at version#.txt", "read at docs.example.org", "sold at shop.example",
                  "looked at file#.csv", "arrive at gate.b#"],
     ["we can ", "please ", "you should ", "the item is ", "then ", ""]),
    ("phone", 1, ["(###) ###-####", "###-###-####", "###.###.####", "### ### ####"],
     ["call ", "phone: ", "tel. ", "my mobile is ", "text me on ", "fax ", "dial ", ""]),
    ("phone", 0, ["###-###-####", "### ### ####", "###.###.####"],
     ["order ", "part no. ", "serial ", "ISBN ", "ticket ", "invoice #", "item ", "batch ", "x", "total: "]),
    ("phone", 1, ["0## #### ####", "0### #######", "(0###) ######", "0# ## ## ## ##", "0##/#######"],
     ["call ", "phone: ", "tel. ", "my mobile is ", "text me on ", "fax ", "dial ", ""]),
    ("phone", 1, ["###-####", "##########", "0##########", "### ######", "## ## ## ##"],
     ["call ", "phone: ", "tel. ", "my mobile is ", "text me on ", "fax ", "dial "]),
    ("phone", 0, ["20##-0#-##", "0#.1#.20##", "20##/1#/## 1#", "19##-20##", "# ### ###", "###.#####", "#.#######", "########", "0#######"],
     ["on ", "since ", "from ", "total ", "about ", "at ", "number ", "order ", "item ", ""]),
    ("card", 1, ["####.####.####.####", "####/####/####/####", "#### ###### #####", "####_####_####_####"],
     ["card: ", "paid with visa ", "my credit card is ", "debit card ", "mastercard "]),
    ("card", 0, ["####-####-####-####", "####.####.####", "####/####/#####", "#### #### #### ####"],
     ["serial ", "order ", "model ", "ref. ", "licence key ", "pages ", "years ", "batch "]),
    ("ip", 1, [":".join(["#a##"] * 8), ":".join(["##f#"] * 8)],
     ["login from ip ", "client ", "visitor ", "host ", "server "]),
    ("ip", 1, ["2001:db8::#", "2001:#a##:##::#f", "fe80::#a##:##f#:#c##", "2a0#:#b##:#::##"],
     ["login from ip ", "client ", "visitor ", "host ", "server ", ""]),
    ("ip", 0, ["a::b", "##::##", "::#", "b::#", "#::"], ["call ", "times ", "ratio ", "version ", "in ", "the class ", ""]),
    ("ip", 0, [":".join(["##"] * 8), ":".join(["#"] * 8)], ["times ", "ratio ", "serial ", "version ", "item "]),
]


def labelled_examples(spark: SparkSession, size: int, seed: int) -> DataFrame:
    """``size`` findings drawn from ``EXAMPLES``, with ``label`` and ``held_out`` for one in four."""
    draw, rows = random.Random(seed), []
    for n in range(size):
        kind, label, forms, lead = EXAMPLES[n % len(EXAMPLES)]
        form, comma = draw.choice(forms), draw.choice([", ", " or ", "; ", "\n"])
        first, *others = ["".join(str(draw.randrange(10)) if c == "#" else c for c in form) for _ in range(4)]
        before = draw.choice(["", "and ", "so ", "the "]) + draw.choice(lead)
        after = draw.choice([".", " and more", ", thanks", ""])
        if draw.random() < LISTED:
            cut = draw.randrange(3)
            before += "".join(other + comma for other in others[:cut])
            after = "".join(comma + other for other in others[cut:]) + after
        rows.append((kind, float(label), first, before[-CONTEXT:], after[:CONTEXT], draw.random() < 0.25))
    return spark.createDataFrame(rows, "kind string, label double, span string, before string, after string, held_out boolean")


def fit_trees(spark: SparkSession, size: int = 4000, seed: int = 7) -> tuple[GBTClassificationModel, dict[str, float]]:
    """The trees, and for each kind the lowest score whose held-out precision is ``PRECISION``."""
    examples = stored(features(labelled_examples(spark, size, seed)).coalesce(1))
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=seed).fit(examples.where("not held_out"))
    ranked = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held_out = scored(model, examples.where("held_out")).withColumn("precision", F.avg("label").over(ranked))
    chosen = held_out.where(F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("score").alias("score")).collect()
    return model, {row["kind"]: row["score"] for row in chosen}


def scored(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    return model.transform(spans).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, as struct ``doc``, with ``found``: its spans of personal data.

    Spans are in order and have ``start``, ``rank`` (the kind's number), ``kind``, ``end``
    (exclusive, in code points) and ``strict``. One row per input row; a null or empty text has
    an empty list. Spans that the trees add never overlap one of the strict rules,
    and none lies inside another.
    """
    rows = stored(matched(docs, text))
    valid = proposals(rows).where(~F.col("strict") | is_valid(F.col("kind"), F.col("span")))
    place = Window.partitionBy("row").orderBy("start")
    end_before = F.max(F.when(F.col("strict"), F.col("end"))).over(place.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    start_after = F.min(F.when(F.col("strict"), F.col("start"))).over(place.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    apart = (F.coalesce(end_before, F.lit(0)) <= F.col("start")) & (F.coalesce(start_after, F.col("end")) >= F.col("end"))
    free = stored(valid.withColumn("apart", apart).where("strict or apart"))

    model, thresholds = fit_trees(docs.sparkSession)
    enough = reduce(lambda rest, kind: F.when(F.col("kind") == kind, F.col("score") >= thresholds[kind]).otherwise(rest),
                    thresholds, F.lit(False))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "kind", "end", "strict")
    widest = Window.partitionBy("row").orderBy("start", F.desc("end"), rank, "form").rowsBetween(Window.unboundedPreceding, -1)
    added = scored(model, features(free.where("not strict"))).where(enough).withColumn(
        "reached", F.coalesce(F.max("end").over(widest), F.lit(0))).where("end > reached")
    spans = free.where("strict").select("row", span.alias("span")).union(added.select("row", span.alias("span")))
    found = spans.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("found"))
    none = F.array().cast(found.schema["found"].dataType)
    return rows.select("row", "doc").join(found, "row", "left").select("doc", F.coalesce("found", none).alias("found"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and places of the strict rules, and all spans."""
    found = personal_data(documents(spark, tables).select("doc_id", "text"))
    strict = F.filter("found", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc.doc_id", *map(count, KINDS), F.sha2(written(strict), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
