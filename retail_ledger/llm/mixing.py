"""Mix documents to target weights per domain, in Spark SQL functions alone.

A naive Bayes classifier, learned from labelled rows, gives every document a soft membership
in each domain.  Mixing then looks for one rate (expected number of copies) per document so
that the expected tokens of each domain match its target.  With ``m`` the memberships, ``t``
the tokens and ``T`` the targets, it minimises ``sum_k (sum_d rate_d * t_d * m_dk - T_k)^2``
over ``rate >= 0`` by projected gradient steps from a rate of 1.

The gradient of a document depends on its memberships and one residual per domain only.  The
steps are therefore kept as one sum per domain, and a rate is ``max(0, 1 + sum_k m_dk * u_k)``:
each step is one aggregation to a row of ``k`` numbers, and no document state is carried.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.columns import let, sample_each, words

BUCKETS = 1 << 13


def _buckets() -> Column:
    return F.transform(words(), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def learn_domains(labelled: DataFrame, most_docs: int = 1_000) -> dict[str, list[float]]:
    """Log probability of each word bucket in each domain, from ``text, domain`` rows.

    Rows with a null domain are left out.  ``most_docs`` bounds the learning sample of each
    domain, about: beyond it, an even share of its rows is taken by a hash of the text, so rare
    domains are learned from all theirs.  The number of domains must be small; one list of :data:`BUCKETS` numbers for each reaches the driver.
    """
    sample = sample_each(labelled.where("domain is not null and text is not null").select("domain", "text"), "domain", most_docs)
    counts = sample.select("domain", F.explode(_buckets()).alias("word")).groupBy("domain", "word").agg(F.count("*").alias("n")).collect()
    model: dict[str, list[float]] = {}
    for row in counts:
        model.setdefault(row["domain"], [1.0] * BUCKETS)[row["word"]] += row["n"]
    return {domain: [math.log(n / sum(model[domain])) for n in model[domain]] for domain in sorted(model)}


def memberships(docs: DataFrame, model: dict[str, list[float]], evidence: int = 4) -> DataFrame:
    """Add ``tokens`` and ``domains``, the document's probability for each domain of ``model``.

    A text with more than ``evidence`` words counts as that many average ones, which keeps
    mixed documents soft.  Texts without words belong to all domains alike.
    """
    # One string literal each, which Spark folds to an array once; 8,192 literals would slow planning.
    tables = [F.split(F.lit(",".join(f"{x:.4f}" for x in model[d])), ",").cast("array<double>") for d in model]
    total = lambda words, table: F.aggregate(words, F.lit(0.0), lambda a, w: a + F.get(table, w))
    scale = lambda n: F.least(F.lit(1.0), F.lit(float(evidence)) / F.greatest(n, F.lit(1)))
    sums = let(
        _buckets(),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.transform(F.array(*(total(w, t) for t in tables)), lambda s: s * scale(F.size(w))).alias("s")
        ),
    )
    out = docs.withColumn("_sums", sums)
    raised = F.transform("_sums.s", lambda s: F.exp(s - F.array_max("_sums.s")))
    out = out.withColumns({"tokens": F.col("_sums.n"), "_raised": raised})
    sum_ = F.aggregate("_raised", F.lit(0.0), lambda a, x: a + x)
    return out.withColumn("domains", F.transform("_raised", lambda x: x / sum_)).drop("_sums", "_raised")


def fit_rates(members: DataFrame, targets: list[float], steps: int = 200, tolerance: float = 1e-3) -> list[float]:
    """One number per domain from which :func:`rate` derives all document rates.

    ``targets`` are the shares that the domains shall have of the same total of tokens.
    Stops once every domain is within ``tolerance`` of the total from its target.  Each step
    is scaled by the domain's own tokens, the curvature of the problem along it.  Warns of the
    remaining gap where ``steps`` don't suffice, as for a domain that has no documents.
    """
    k = len(targets)
    held = lambda i: F.col("tokens") * F.col("domains")[i]
    # Equal memberships behave alike, so the steps run over their rounded values with summed tokens.
    cells = (
        members.where("tokens > 0")
        .groupBy(F.transform("domains", lambda x: F.round(x, 3)).alias("domains"))
        .agg(F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    first = cells.agg(*(F.sum(held(i)).alias(f"s{i}") for i in range(k)), F.sum("tokens").alias("all")).first()
    if not first["all"]:
        return [0.0] * k
    goal = [t / sum(targets) * first["all"] for t in targets]
    pushed = [0.0] * k
    for _ in range(steps):
        now = cells.agg(*(F.sum(rate(pushed) * held(i)) for i in range(k)), *(F.sum(F.when(rate(pushed) > 0, held(i) * F.col("domains")[i])) for i in range(k))).first()
        if all(abs(now[i] - goal[i]) <= tolerance * first["all"] for i in range(k)):
            break
        for i in range(k):
            pushed[i] += (goal[i] - now[i]) / max(now[k + i] or 0.0, 1e-3 * first["all"])
    else:
        gap = max(abs(now[i] - goal[i]) for i in range(k)) / first["all"]
        warnings.warn(f"the rates miss a domain's target by {gap:.1%} of all tokens", stacklevel=2)
    return pushed


def rate(pushed: list[float]) -> Column:
    """Expected number of copies of a document, from its ``domains``."""
    return F.greatest(F.lit(0.0), sum((F.col("domains")[i] * u for i, u in enumerate(pushed)), F.lit(1.0)))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``doc_id, tokens, domains, rate`` of every document; ``domains`` maps names to memberships.

    ``docs`` needs a unique ``doc_id`` and ``text``; ``labelled`` has ``text, domain``.
    ``targets`` weighs the domains; those left out get nothing, and by default all have equal
    shares.  The total of expected tokens stays that of the input.  Where no document belongs
    to a domain its target can't be met.  Texts without words keep a rate near 1.  Without
    labelled rows there are no domains and every rate is 1.
    """
    docs = docs.select("doc_id", "text")
    model = learn_domains(labelled)
    if not model:
        none = F.create_map().cast("map<string,double>")
        return docs.select("doc_id", F.size(words()).cast("long").alias("tokens"), none.alias("domains"), F.lit(1.0).alias("rate"))
    members = memberships(docs, model).drop("text").checkpoint()
    pushed = fit_rates(members, [float(targets.get(d, 0.0)) if targets else 1.0 for d in model])
    named = F.map_from_arrays(F.array(*map(F.lit, model)), "domains")
    return members.select("doc_id", "tokens", named.alias("domains"), rate(pushed).alias("rate"))
