"""Queries over documents as plain column expressions.

Each clause yields a match column (never null, so negation is safe) and a
score column. Text clauses score with BM25 (k1 = 1.2, b = 0.75), summed over
distinct query tokens:

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

``N`` and ``avgdl`` cover the searched documents with at least one token in
the field; statistics for every text clause of a query come from one
aggregate over those documents. Keyword fields compare as exact,
case-sensitive strings (ranges too); a list field matches if any element
does; null and unknown fields never match. Field names resolve
case-sensitively against the schema.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cohortspark.functions.text import (contains_phrase, query_tokens, term_frequency, token_sequence,
                                        tokens)

K1 = 1.2
B = 0.75


def _false() -> Column:
    return F.lit(False)


def _tok_col(field_name: str) -> str:
    return f"_tok_{field_name}"


@dataclass
class Context:
    schema: StructType
    stats: dict = field(default_factory=dict)

    def field_type(self, name: str) -> DataType | None:
        for f in self.schema.fields:
            if f.name == name:
                return f.dataType
        return None

    def col(self, name: str) -> Column:
        return F.col(f"`{name}`")

    def operand(self, name: str, value: object) -> Column:
        """A query value to compare with a field; text fields compare as text."""
        dtype = self.field_type(name)
        target = dtype.elementType if isinstance(dtype, ArrayType) else dtype
        is_number = isinstance(value, (bool, int, float))
        return F.lit(_as_text(value) if is_number and target is not None and target.typeName() == "string" else value)


class Clause:
    boost: float = 1.0

    def text_fields(self) -> dict[str, set[str]]:
        """Text fields this clause tokenizes, with the tokens it scores."""
        return {}

    def compile(self, ctx: Context) -> tuple[Column, Column]:
        raise NotImplementedError


def _merge(into: dict[str, set[str]], other: dict[str, set[str]]) -> dict[str, set[str]]:
    for k, v in other.items():
        into.setdefault(k, set()).update(v)
    return into


def _value_match(ctx: Context, name: str, pred) -> Column:
    """Apply ``pred`` to a scalar field, or to any element of a list field."""
    dtype = ctx.field_type(name)
    if dtype is None:
        return _false()
    c = ctx.col(name)
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.exists(c, lambda x: F.coalesce(pred(x), _false())), _false())
    return F.coalesce(pred(c), _false())


@dataclass
class MatchAll(Clause):
    boost: float = 1.0

    def compile(self, ctx):
        return F.lit(True), F.lit(float(self.boost))


@dataclass
class Term(Clause):
    field: str
    value: object
    boost: float = 1.0

    def compile(self, ctx):
        m = _value_match(ctx, self.field, lambda c: c == ctx.operand(self.field, self.value))
        return m, F.lit(float(self.boost))


@dataclass
class Terms(Clause):
    field: str
    values: list
    boost: float = 1.0

    def compile(self, ctx):
        vals = [ctx.operand(self.field, v) for v in self.values]
        m = _value_match(ctx, self.field, lambda c: c.isin(*vals)) if vals else _false()
        return m, F.lit(float(self.boost))


@dataclass
class MatchKeyword(Clause):
    """Whole-value match; the query value is taken as the field's type."""

    field: str
    query: object
    boost: float = 1.0

    def compile(self, ctx):
        dtype = ctx.field_type(self.field)
        if dtype is None:
            return _false(), F.lit(float(self.boost))
        target = dtype.elementType if isinstance(dtype, ArrayType) else dtype
        if target.typeName() == "string":
            value = F.lit(_as_text(self.query))
        else:
            value = F.lit(self.query).try_cast(target)
        return _value_match(ctx, self.field, lambda c: c == value), F.lit(float(self.boost))


def _as_text(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


@dataclass
class Range(Clause):
    field: str
    gte: object = None
    gt: object = None
    lte: object = None
    lt: object = None
    boost: float = 1.0

    def compile(self, ctx):
        def pred(c):
            conds = []
            if self.gte is not None:
                conds.append(c >= ctx.operand(self.field, self.gte))
            if self.gt is not None:
                conds.append(c > ctx.operand(self.field, self.gt))
            if self.lte is not None:
                conds.append(c <= ctx.operand(self.field, self.lte))
            if self.lt is not None:
                conds.append(c < ctx.operand(self.field, self.lt))
            out = c.isNotNull()
            for x in conds:
                out = out & x
            return out
        return _value_match(ctx, self.field, pred), F.lit(float(self.boost))


def glob_to_like(pattern: str) -> str:
    """'*' any run, '?' one character; every other character, '%' and '_'
    included, matches itself."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


@dataclass
class Wildcard(Clause):
    field: str
    pattern: str
    boost: float = 1.0

    def compile(self, ctx):
        like = glob_to_like(self.pattern)
        return _value_match(ctx, self.field, lambda c: c.like(like)), F.lit(float(self.boost))


@dataclass
class Exists(Clause):
    field: str
    boost: float = 1.0

    def compile(self, ctx):
        dtype = ctx.field_type(self.field)
        if dtype is None:
            return _false(), F.lit(float(self.boost))
        c = ctx.col(self.field)
        if isinstance(dtype, ArrayType):
            m = c.isNotNull() & (F.size(F.array_compact(c)) > 0)
        else:
            m = c.isNotNull()
        return m, F.lit(float(self.boost))


@dataclass
class MatchText(Clause):
    """Ranked token match, OR (any token) or AND (every token)."""

    field: str
    query: str
    operator: str = "or"
    boost: float = 1.0

    @property
    def terms(self) -> list[str]:
        return query_tokens(self.query)

    def text_fields(self):
        return {self.field: set(self.terms)}

    def compile(self, ctx):
        terms = self.terms
        if not terms or ctx.field_type(self.field) is None:
            return _false(), F.lit(0.0)
        st = ctx.stats[self.field]
        toks = F.col(_tok_col(self.field))
        dl = F.size(toks)
        n, avgdl = st["n"], st["avgdl"] or 1.0
        score = F.lit(0.0)
        present = []
        for t in terms:
            tf = term_frequency(toks, t)
            df = st["df"].get(t, 0)
            idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
            part = F.lit(idf) * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / F.lit(avgdl)))
            score = score + F.when(tf > 0, part).otherwise(F.lit(0.0))
            present.append(F.array_contains(toks, F.lit(t)))
        combine = (lambda a, b: a | b) if self.operator == "or" else (lambda a, b: a & b)
        m = present[0]
        for p in present[1:]:
            m = combine(m, p)
        return F.coalesce(m, _false()), score * F.lit(float(self.boost))


@dataclass
class Fuzzy(Clause):
    """Token within an edit distance of the query token, sharing a prefix."""

    field: str
    query: str
    fuzziness: int = 1
    prefix_length: int = 0
    boost: float = 1.0

    def text_fields(self):
        return {self.field: set()}

    def _near(self, q: str):
        prefix = q[: self.prefix_length]
        # levenshtein with a threshold returns -1 beyond it.
        return lambda t: t.startswith(F.lit(prefix)) & (F.levenshtein(t, F.lit(q), self.fuzziness) >= 0)

    def compile(self, ctx):
        terms = query_tokens(self.query)
        if not terms or ctx.field_type(self.field) is None:
            return _false(), F.lit(0.0)
        toks = F.col(_tok_col(self.field))
        ms = [F.exists(toks, self._near(q)) for q in terms]
        m = ms[0]
        for x in ms[1:]:
            m = m | x
        return F.coalesce(m, _false()), F.lit(float(self.boost))


@dataclass
class Phrase(Clause):
    field: str
    phrase: str
    boost: float = 1.0

    def text_fields(self):
        return {self.field: set()}

    def compile(self, ctx):
        if ctx.field_type(self.field) is None:
            return _false(), F.lit(float(self.boost))
        m = contains_phrase(F.col(_tok_col(self.field)), token_sequence(self.phrase))
        return F.coalesce(m, _false()), F.lit(float(self.boost))


@dataclass
class Bool(Clause):
    """must and filter must hold; at least ``minimum_should_match`` should
    clauses hold; no must_not clause holds. Only must and should score."""

    must: list[Clause] = field(default_factory=list)
    filter: list[Clause] = field(default_factory=list)
    should: list[Clause] = field(default_factory=list)
    must_not: list[Clause] = field(default_factory=list)
    minimum_should_match: int | None = None
    boost: float = 1.0

    def text_fields(self):
        out: dict[str, set[str]] = {}
        for c in (*self.must, *self.filter, *self.should, *self.must_not):
            _merge(out, c.text_fields())
        return out

    def compile(self, ctx):
        match = F.lit(True)
        score = F.lit(0.0)
        for c in self.must:
            m, s = c.compile(ctx)
            match = match & m
            score = score + F.when(m, s).otherwise(F.lit(0.0))
        for c in self.filter:
            m, _ = c.compile(ctx)
            match = match & m
        if self.should:
            hits = F.lit(0)
            for c in self.should:
                m, s = c.compile(ctx)
                hits = hits + m.cast("int")
                score = score + F.when(m, s).otherwise(F.lit(0.0))
            need = self.minimum_should_match
            if need is None:
                need = 0 if (self.must or self.filter) else 1
            match = match & (hits >= F.lit(need))
        for c in self.must_not:
            m, _ = c.compile(ctx)
            match = match & ~m
        if not (self.must or self.should):
            score = F.lit(0.0)
        return match, score * F.lit(float(self.boost))


@dataclass
class Boosting(Clause):
    positive: Clause
    negative: Clause
    negative_boost: float = 0.5

    def text_fields(self):
        return _merge(dict(self.positive.text_fields()), self.negative.text_fields())

    def compile(self, ctx):
        pm, ps = self.positive.compile(ctx)
        nm, _ = self.negative.compile(ctx)
        return pm, F.when(nm, ps * F.lit(float(self.negative_boost))).otherwise(ps)


def with_tokens(docs: DataFrame, query: Clause) -> DataFrame:
    fields = [f for f in query.text_fields() if f in docs.columns]
    if not fields:
        return docs
    return docs.withColumns({_tok_col(f): tokens(F.col(f"`{f}`")) for f in fields})


def corpus_stats(tokenized: DataFrame, query: Clause) -> dict:
    """N, avgdl and df per scored token, for every text field, in one pass.

    The result is one small row (its size is set by the query, not the
    data), so it is brought to the driver and inlined as literals.
    """
    # Only scored clauses need statistics; phrase and fuzzy clauses list
    # their field with no terms, so they add tokens but no aggregate pass.
    wanted = {f: t for f, t in query.text_fields().items() if t and _tok_col(f) in tokenized.columns}
    if not wanted:
        return {}
    aggs, keys = [], []
    for i, (f, terms) in enumerate(sorted(wanted.items())):
        toks = F.col(_tok_col(f))
        has = F.size(toks) > 0
        aggs += [F.count_if(has).alias(f"n{i}"), F.sum(F.when(has, F.size(toks))).alias(f"s{i}")]
        keys.append((f, i, sorted(terms)))
        for j, t in enumerate(sorted(terms)):
            aggs.append(F.count_if(F.array_contains(toks, F.lit(t))).alias(f"d{i}_{j}"))
    row = tokenized.agg(*aggs).first().asDict()
    stats = {}
    for f, i, terms in keys:
        n = row[f"n{i}"] or 0
        total = row[f"s{i}"] or 0
        stats[f] = {"n": n, "avgdl": (total / n) if n else 0.0,
                    "df": {t: row[f"d{i}_{j}"] or 0 for j, t in enumerate(terms)}}
    return stats


def search(docs: DataFrame, query: Clause) -> DataFrame:
    """Matching documents with a ``_score`` column.

    Pass documents already restricted to what the caller may read, so that
    unreadable documents affect neither statistics nor scores.
    """
    tokenized = with_tokens(docs, query)
    ctx = Context(docs.schema, corpus_stats(tokenized, query))
    match, score = query.compile(ctx)
    out = tokenized.where(match).withColumn("_score", score.cast("double"))
    return out.drop(*[c for c in tokenized.columns if c.startswith("_tok_")])


def top_hits(hits: DataFrame, n: int = 10, key: str = "root_id") -> DataFrame:
    """Best ``n`` hits by score, ties by key, ranked from 1."""
    from cohortspark.operators.ranking import top_n
    return top_n(hits, n, F.col("_score").desc(), F.col(key).asc())


def count_hits(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def sort_page(docs: DataFrame, sort_field: str, offset: int, size: int, fields: list[str],
              key: str = "root_id", ascending: bool = True) -> DataFrame:
    """One page in field order, nulls last, with positions and chosen fields."""
    from cohortspark.operators.ranking import top_n
    c = F.col(f"`{sort_field}`")
    order = c.asc_nulls_last() if ascending else c.desc_nulls_last()
    page = top_n(docs, size, order, F.col(key).asc(), offset=offset, name="position", rank_type="bigint")
    return page.select("position", *fields)


def multi_index(indexes: dict[str, DataFrame]) -> DataFrame:
    """All indexes as one table with an ``_index`` column; fields missing from
    one mapping are null there."""
    out = None
    for name, df in indexes.items():
        tagged = df.withColumn("_index", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
