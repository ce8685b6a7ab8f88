"""Secret scanning through a trigram inverted index.

Each rule is a regular expression. From it follows a Boolean trigram query: the trigrams of
which a text must hold some combination before the expression can match at all. Postings of
those trigrams are intersected to find candidate texts, and only candidates are searched with
the expression. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.text import filled
from tillcast.session import materialize


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: The base kinds, then key formats that their issuers document.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
#: Most spellings that one stretch of a pattern may expand to.
SPELLINGS = 64


def _spellings(items: list) -> set[str] | None:
    """Every string the items can match, or None if there are too many."""
    found = {""}
    for kind, arg in items:
        if kind is op.LITERAL:
            more = {chr(arg)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            more = {chr(c) for _, c in arg}
        elif kind is op.SUBPATTERN:
            more = _spellings(list(arg[3]))
        elif kind is op.BRANCH:
            each = [_spellings(list(b)) for b in arg[1]]
            more = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and arg[1] is not op.MAXREPEAT and arg[1] <= 3:
            once = _spellings(list(arg[2]))
            more = None if once is None else {"".join(p) for n in range(arg[0], arg[1] + 1)
                                              for p in product(once, repeat=n)}
        else:
            more = None
        if more is None or len(found) * len(more) > SPELLINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which one must be wholly present, as lower-case trigrams.

    An empty list means that the pattern has no mandatory trigrams. Of all stretches with a
    few known spellings, the one whose shortest spelling is longest gives the query.
    """
    stretches, current = [], {""}
    for item in _parser.parse(pattern):
        more = _spellings([item])
        if more is not None and len(current) * len(more) <= SPELLINGS:
            current = {a + b for a in current for b in more}
        else:
            stretches.append(current)
            current = more or {""}
    best = max([*stretches, current], key=lambda s: (min(map(len, s)), -len(s)))
    if min(map(len, best)) < 3:
        return []
    grams = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in map(str.lower, best)}
    return sorted((g for g in grams if not any(other < g for other in grams)), key=sorted)


def post_trigrams(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, text_key) of the given trigrams, case ignored."""
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(F.col("_lower"), g))
    return (texts.select("text_key", F.lower("text").alias("_lower"))
            .select("text_key", F.explode(present).alias("trigram")))


def candidates(postings: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """(text_key, rules): the rules, as bits, whose trigram query each text satisfies."""
    spark = postings.sparkSession
    clauses = [(rule, clause, gram, 1 << i, (1 << len(grams)) - 1) for rule, query in queries.items()
               for clause, grams in enumerate(query) for i, gram in enumerate(sorted(grams))]
    wanted = spark.createDataFrame(clauses, "rule int, clause int, trigram string, bit long, whole long")
    return (postings.join(F.broadcast(wanted), "trigram")
            .groupBy("text_key", "rule", "clause").agg(F.bit_or("bit").alias("seen"), F.max("whole").alias("whole"))
            .where("seen = whole").groupBy("text_key")
            .agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules")))


def matches(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of the rule's leftmost non-overlapping matches."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("before"),
                         found.alias("match"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    span = lambda start, end: F.struct(start.cast("int").alias("start"), F.lit(rule.kind).alias("kind"),
                                       end.cast("int").alias("end"))
    none = F.slice(F.array(span(F.lit(0), F.lit(0))), 1, 0)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["match"])
        return F.struct(end.alias("at"), F.when(F.char_length(part["value"]) >= rule.shortest, F.concat(
            done["spans"], F.array(span(start, end)))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` that are named doc_id or text, and ``secrets``.

    ``secrets`` is an array of (start, kind, end) ordered by start, then by the rules' order.
    A null text counts as empty and has none. Repeated rows are each searched. Other columns
    are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", filled("text").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    queries = {i: q for i, r in enumerate(rules) if (q := trigram_query(r.pattern))}
    grams = sorted({g for q in queries.values() for c in q for g in c})
    if grams:
        chosen = candidates(materialize(post_trigrams(texts, grams), "trigram-postings"), queries)
        texts = texts.join(chosen, "text_key", "left")
    else:
        texts = texts.withColumn("rules", F.lit(0).cast("long"))

    def spans(i: int, rule: Rule) -> Column:
        found = matches(F.col("text"), rule)
        if i not in queries:
            return F.when(F.rlike("text", F.lit(rule.pattern)), found)
        return F.when(F.coalesce("rules", F.lit(0)).bitwiseAND(1 << i) != 0, found)

    found = [spans(i, r) for i, r in enumerate(rules)]
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    order = lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("rank"), s["kind"], s["end"])
    empty = F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit("").alias("kind"), F.lit(0).alias("end"))), 1, 0)
    every = reduce(lambda a, b: F.concat(a, b), [F.coalesce(f, empty) for f in found])
    return texts.select("doc_id", "text", F.array_sort(F.transform(every, order)).alias("secrets"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))
