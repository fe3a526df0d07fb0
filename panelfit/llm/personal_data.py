"""Personal data in texts, found by weak supervision with DataFrame operations only.

Patterns propose spans. Three labelers vote on each: its form, a gazetteer of known codes and the words
before it. Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler
is without any labelled text, and its soft labels train the final classifier, a naive Bayes model over
votes, kind and length. Counts of patterns are a few hundred rows however large the corpus is.

Spans of the four base kinds (email, ip, card, phone) are certain by their definition and always stay;
the classifier decides on the further kinds, which are looser.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.llm.common import documents, durable, unused

CONTEXT = 40
ACCEPTED = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of span: what a text must hold for the search to be worth it, and the pattern.

    ``guard`` says which characters may not stand before a match, unless another match ends there. It keeps
    the search linear in long runs of characters that only begin like a match.
    """

    name: str
    cue: str
    guard: str
    pattern: str
    digits: tuple[int, int] | None = None
    form: str = ""
    gazetteer: str = ""
    context: str = ""


#: Common given names, by which a name after a title is told from an office or a firm.
GIVEN_NAMES = ("Alexander|Alice|Ana|Andrea|Andrew|Anna|Anne|Antonio|Barbara|Carlos|Charles|Christine|Claire|Claudia|Daniel|David|Elena|Elizabeth|Emma|"
               "Eva|Francisco|Frank|George|Hans|Isabel|James|Jan|Jean|Jennifer|John|Jorge|José|Juan|Julia|Karen|Karl|Katharina|Laura|Linda|Louis|Lucia|"
               "Luis|Manuel|Marc|Maria|Marie|Mark|Martin|Mary|Michael|Michel|Nicole|Olivier|Patricia|Paul|Peter|Philippe|Pierre|Richard|Robert|Sabine|"
               "Sarah|Sofia|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang")
BASE_KINDS = (
    Kind("email", "@", r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None,
         r"^[A-Za-z0-9][^@]*@[^@]+\.[A-Za-z]{2,}$", r"\.(com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl|ch|at)$", r"mail|contact|write|reach"),
    Kind("ip", r"[0-9]\.[0-9]", r"[0-9]", r"[0-9]++(?:\.[0-9]++){3}", None,
         r"^[1-9]", r"^(?!0|10\.|127\.|192\.168\.|255\.)", r"\bip\b|address|host|server|client|by an"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9]", r"[0-9](?:[ -]?[0-9])++", (16, 19),
         r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4,7}$", r"^[3-6]", r"card|visa|credit|pay|account"),
    Kind("phone", r"\+[0-9]", r"(?!)", r"\+[0-9][ ().0-9-]+[0-9]", (8, 15),
         r"^\+[0-9]{1,3}[ .-]?(\([0-9]+\)|[0-9]+)([ .-]?[0-9]{2,})+$",
         r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"phone|tel|call|mobile|fax|cell"),
)
FURTHER_KINDS = (
    Kind("spoken_email", r"(?i)[(\[] ?at ?[)\]]", r"[A-Za-z0-9._%+-]",
         r"[A-Za-z0-9._%+-]++ ?[(\[] ?(?:at|AT) ?[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[] ?(?:dot|DOT) ?[)\]]) ?[A-Za-z0-9-]++)++", None,
         r"[A-Za-z]{2,}$", r"(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$", r"mail|contact|write|reach"),
    Kind("national_phone", r"[0-9][ .-][0-9]{3}[ .-][0-9]{4}|\) ?[0-9]{3}[ .-][0-9]{4}", r"[0-9A-Za-z+().-]",
         r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])", (10, 10),
         r"^\(?[2-9]", r"^\(?(?!000|911|999)", r"phone|tel|call|mobile|fax|cell"),
    Kind("social_security", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"[0-9A-Za-z.-]", r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", (9, 9),
         r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^[0-8]", r"ssn|social|security|tax"),
    Kind("bank_account", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", r"[0-9A-Za-z]",
         r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])", (10, 32),
         r"^[A-Z]{2}[0-9]{2}[ 0-9A-Z]{11,}$", r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)", r"iban|account|bank|transfer"),
    Kind("birth_date", r"(?i)born|birth|\bdob\b|geboren|geburt|naissance|nacimiento", r"[0-9A-Za-z./-]",
         r"(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9./-]*[0-9])", (6, 8),
         r"^(0?[1-9]|[12][0-9]|3[01])[./-](0?[1-9]|[12][0-9]|3[01])[./-]|-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])$",
         r"(19[0-9]{2}|20[012][0-9])", r"born|birth|\bdob\b|geboren|geburt|naissance|nacimiento"),
    Kind("street_address", r"[0-9] ?[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}(?:St|R|A|L|D|B|W|C|S)|(?:stra(?:ß|ss)e|weg|platz|gasse|allee) [0-9]", r"[0-9A-Za-z]",
         r"(?:[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Way|Court|Square)"
         r"|[A-ZÄÖÜ][a-zäöüß]+(?:stra(?:ß|ss)e|weg|platz|gasse|allee) [0-9]{1,4}[a-z]?)(?![0-9A-Za-z])", None,
         r"^[1-9]|[a-z] [1-9]", r"(Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|stra(ß|ss)e [0-9]+[a-z]?)$", r"address|live|resid|deliver|ship|home|wohn|adresse"),
    Kind("person", r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sra?)\.? [A-ZÄÖÜÉ]", r"[0-9A-Za-z]",
         r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sra?)\.? [A-ZÄÖÜÉ][\p{Ll}]+(?:[ -][A-ZÄÖÜÉ][\p{Ll}]+){0,2}", None,
         r" [^ ]+ [^ ]+$", rf" ({GIVEN_NAMES})( |$)", r"dear|name|contact|signed|regards|patient|client|by$|liebe|chère?|estimad"),
)
KINDS = BASE_KINDS + FURTHER_KINDS


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _account_check(match: Column) -> Column:
    """Whether an account number passes its check: its first four characters moved to the end, letters as 10 to 35, modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    return F.aggregate(signs, F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c.between("0", "9"), (rest * 10 + c.try_cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def _pieces(text: Column, kind: Kind) -> Column:
    """Each match with the text since the match before it, so that lengths add up to places."""
    search = rf"\G[\s\S]*?(?:\G|(?<!{kind.guard}))(?:{kind.pattern})"
    found = F.when(text.rlike(kind.cue), F.regexp_extract_all(text, F.lit(search), F.lit(0)))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda piece, i: F.struct(
        F.lit(kind.name).alias("kind"), i.alias("place"), F.length(piece).alias("length"),
        F.regexp_extract(piece, rf"(?:^|(?<!{kind.guard}))({kind.pattern})$", 1).alias("match"),
        F.right(piece, F.lit(CONTEXT + 80)).alias("before")))


def _valid(match: Column, kind: Column) -> Column:
    ok = F.lit(True)
    for k in KINDS:
        if k.digits:
            ok = F.when(kind == k.name, F.length(_digits(match)).between(*k.digits)).otherwise(ok)
    small = F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    return F.when(kind == "ip", small).when(kind == "card", ok & _luhn(match)).when(kind == "bank_account", ok & _account_check(match)).otherwise(ok)


def propose_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``_id, _print, kind, start, end, match, before`` of every valid match; code points, end exclusive.

    Id and fingerprint of the text name a document, so a repeated id mixes no places; repeated rows count once.
    """
    pieces = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_print"),
                         F.explode(F.concat(*(_pieces(F.col(text_column), k) for k in KINDS))).alias("_p"))
    order = Window.partitionBy("_id", "_print", "kind").orderBy("place")
    placed = (pieces.select("_id", "_print", "_p.*")
              .withColumn("_new", ~F.col("place").eqNullSafe(F.lag("place").over(order)))
              .withColumn("end", F.sum(F.when(F.col("_new"), F.col("length"))).over(order)).where("_new"))
    width = F.length("match")
    return (placed.where(_valid(F.col("match"), F.col("kind")))
            .select("_id", "_print", "kind", (F.col("end") - width).alias("start"), "end", "match",
                    F.lower(F.expr("right(left(before, length(before) - length(match)), 40)")).alias("before")))


def _votes(spans: DataFrame) -> DataFrame:
    """Votes of the three labelers (1 for, 0 against) and the digits' count in steps of four."""
    votes = {}
    for labeler, column in (("form", "match"), ("gazetteer", "match"), ("context", "before")):
        vote = F.lit(False)
        for k in KINDS:
            vote = F.when(F.col("kind") == k.name, F.col(column).rlike(getattr(k, labeler))).otherwise(vote)
        votes[labeler] = vote.cast("int")
    return spans.withColumns(votes).withColumn("width", F.least(F.length(_digits(F.col("match"))) / 4, F.lit(5)).cast("int"))


LABELERS = ("form", "gazetteer", "context")


def estimate_reliability(patterns: list[tuple], rounds: int = 50) -> dict[tuple, float]:
    """Posterior that a span is personal data, for each (kind, width, votes...) pattern with its count.

    The first half of the rounds fits the labelers' hit rates and each kind's prior from the votes alone;
    the soft labels then train a naive Bayes classifier that also sees the width.
    """
    posterior = {p[:-1]: (sum(p[2:-1]) + 0.5) / (len(LABELERS) + 1) for p in patterns}
    for step in range(rounds):
        votes = range(2, 2 + len(LABELERS))
        mass, seen = defaultdict(lambda: [0.0, 0.0]), [1.0, 1.0]
        for *key, count in patterns:
            for label, weight in enumerate((1 - posterior[tuple(key)], posterior[tuple(key)])):
                seen[label] += weight * count
                mass["prior", key[0]][label] += weight * count
                mass["width", *key[:2]][label] += weight * count
                for place in votes:
                    mass[place, key[place]][label] += weight * count
        for key in posterior:
            against, speaking = mass["prior", key[0]]
            odds = (speaking + 1) / (against + 1)
            if step >= rounds // 2:
                # Widths are compared within a kind: some kinds have no digits at all.
                others, own = mass["width", *key[:2]]
                odds *= (own + 1) / (speaking + 2) / ((others + 1) / (against + 2))
            for place in votes:
                odds *= (mass[place, key[place]][1] + 1) / (seen[1] + 2) / ((mass[place, key[place]][0] + 1) / (seen[0] + 2))
            posterior[key] = odds / (1 + odds)
    return posterior


def _accepted_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The proposed spans that stay, with their confidence."""
    voted = durable(_votes(propose_spans(docs, id_column, text_column)))
    keys = ["kind", "width", *LABELERS]
    counts = [tuple(r) for r in voted.groupBy(*keys).count().collect()]
    table = docs.sparkSession.createDataFrame([(*k, p) for k, p in estimate_reliability(counts).items()],
                                              "kind string, width int, form int, gazetteer int, context int, confidence double")
    base = F.col("kind").isin([k.name for k in BASE_KINDS])
    by_start = Window.partitionBy("_id", "_print").orderBy("start", "end", "kind")
    ahead = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    return (voted.join(F.broadcast(table), keys).withColumn("_ahead", ahead).withColumn("_after", after)
            .where(base | ((F.col("confidence") >= ACCEPTED) & (F.coalesce("_ahead", F.lit(0)) <= F.col("start"))
                           & (F.col("_after").isNull() | (F.col("_after") >= F.col("end")))))
            .withColumn("confidence", F.when(base, 1.0).otherwise(F.col("confidence"))))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, kind, start, end, match, confidence``: the spans of personal data, one row each.

    Null and empty texts have none. Repeated rows give their spans once; other columns are ignored. Further
    kinds that overlap a base span or that the classifier doubts are left out.
    """
    return _accepted_spans(docs, id_column, text_column).select(
        F.col("_id").alias(id_column), "kind", "start", "end", "match", "confidence")


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as ``[email]``.

    Rows and columns stay as they are, repeated rows and rows without an id too.
    """
    found = _accepted_spans(docs, id_column, text_column)
    before = F.max("end").over(Window.partitionBy("_id", "_print").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1))
    of, print_, marked = unused(docs, "_id", "_print", "_marks")
    marks = (found.withColumn("_from", F.coalesce(before, F.lit(0))).where(F.col("end") > F.col("_from"))
             .groupBy(F.col("_id").alias(of), F.col("_print").alias(print_))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "_from", "kind"))).alias(marked)))
    text = F.col(text_column)
    parts = F.transform(marked, lambda m: F.concat(
        F.substring(text, m["_from"].cast("int") + 1, F.greatest(m["start"] - m["_from"], F.lit(0)).cast("int")), F.lit("["), m["kind"], F.lit("]")))
    rest = F.substring(text, F.element_at(marked, -1)["end"].cast("int") + 1, F.length(text))
    masked = F.when(F.col(marked).isNull(), text).otherwise(F.concat(F.array_join(parts, ""), rest))
    own = F.col(id_column).eqNullSafe(F.col(of)) & (F.xxhash64(text_column) == F.col(print_))
    return docs.join(marks, own, "left").withColumn(text_column, masked).select(docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its base spans, their digest, and all spans as text."""
    docs = documents(spark, data_dir)
    rank = F.lit(0)
    for place, kind in enumerate(KINDS):
        rank = F.when(F.col("kind") == kind.name, place).otherwise(rank)
    found = (find_personal_data(docs).withColumn("_rank", rank).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("_rank", "start", "end", "kind"))).alias("_spans")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    joined = docs.select("doc_id").join(found, "doc_id", "left").withColumn(
        "_spans", F.coalesce("_spans", F.array().cast("array<struct<_rank:int,start:bigint,end:bigint,kind:string>>")))
    base = F.filter("_spans", lambda s: s["_rank"] < len(BASE_KINDS))

    def counted(kind: Kind) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return joined.select(
        "doc_id", *map(counted, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))
