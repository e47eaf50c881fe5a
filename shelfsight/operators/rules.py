"""Rule tables whose null fields match anything ("wildcard" rules).

Rules are configuration: a few rows per client. They are matched against the
small dimension they describe (the item catalog, the mapping of answers), so
the per-fact work is a plain equi-join to an already-resolved key -> rule map.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.keys import norm_text
from shelfsight.operators.pick import pick_one


def most_specific_rule(facts: DataFrame, rules: DataFrame, fact_key: list[str], fields: list[tuple[str, str]],
                       rule_id: str, equi: list[tuple[str, str]] | None = None) -> DataFrame:
    """Attach to each fact the matching rule with most non-null fields, then smallest id.

    ``facts`` must hold one row per ``fact_key``. ``fields`` pairs (fact column,
    rule column); a rule field matches when it is null or equal ignoring case
    and surrounding spaces. ``equi`` pairs must be equal (normalised). Facts
    without a match keep null rule columns. Rule columns come back with an
    ``r_`` prefix.

    Rules are a configuration table (bounded by clients x answers), hence
    broadcast; the pick per fact key is an aggregate on the fact key, which
    reuses the facts' partitioning when they were just de-duplicated on it.
    """
    r = rules.select(*[F.col(c).alias(f"r_{c}") for c in rules.columns])
    conds = [(F.col(f"r_{rc}").isNull()) | (norm_text(F.col(f"r_{rc}")) == norm_text(F.col(fc)))
             for fc, rc in fields]
    conds += [norm_text(F.col(f"r_{rc}")) == norm_text(F.col(fc)) for fc, rc in (equi or [])]
    cond = reduce(lambda a, b: a & b, conds)
    specificity = reduce(lambda a, b: a + b, [F.col(f"r_{rc}").isNotNull().cast("int") for _, rc in fields])
    matched = facts.join(F.broadcast(r), cond, "left").withColumn("_spec", specificity)
    rid = F.col(f"r_{rule_id}")
    best = pick_one(matched, fact_key, [rid.isNull(), -F.col("_spec"), rid])
    return best.drop("_spec")
