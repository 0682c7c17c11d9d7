"""Fitment: which parts fit which vehicles on an as-of date.

A rule fits a vehicle when it is in force, its part is active, the model is
equal, BM/BR/market are equal or wildcarded (null on the rule), and all
required options are installed. There is no precedence between rules: every
fitting rule, version and position yields a row.

Plan shape. Instead of four joins (one per wildcard class), each vehicle is
expanded into its probe keys ``(bm, br)``, ``(bm, *)``, ``(*, br)`` and
``(*, *)``, each for its own market and for "any market", and joined once on
``model_type`` plus null-safe BM/BR/market keys; the option test is the only
residual condition of that join, and pairs that hashed option bits rule out skip it. The rules side
is catalogue-sized and broadcast after a row-count check, so the vehicle side
is never shuffled by the join and the hot model (a fifth of all vehicles) does
not concentrate in one task. Vehicles are hash-partitioned by VIN up front:
that one shuffle of the (small) vehicle table also satisfies the final
de-duplication, so the (large) match output is never shuffled. Rules that test
a vehicle for the same are joined as one row with a list of their keys, and
the lists of a vehicle are merged, which is much cheaper than to de-duplicate
a row for every match (:func:`keys_per_vehicle`). The number of
partitions follows the number of vehicles, so the matches that one task holds
stay within its memory however large the fleet is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import has_all_options, in_force, option_bits
from ..sources.schemas import MATCH_COLUMNS
from .common import (DEFAULT_MAX_BROADCAST_ROWS, DEFAULT_SALT_BUCKETS, has_at_most,
                     replicate_for_salt, salt_column, shuffle_partitions)

#: Vehicle rows that one task matches. A vehicle has some hundred matches, which the task de-duplicates in memory.
VEHICLES_PER_TASK = 10_000

SPECIFICITY_CLASSES = ("exact", "bm_only", "br_only", "model_only")


def _null_str() -> F.Column:
    return F.lit(None).cast("string")


def active_parts(parts: DataFrame) -> DataFrame:
    """Distinct part numbers with at least one row flagged active (null is not active)."""
    return parts.where(F.col("is_active")).select("part_number").distinct()


def rules_in_force(rules: DataFrame, as_of) -> DataFrame:
    """Rule rows active and effective on ``as_of`` (inclusive ends; repeats kept)."""
    return rules.where(in_force(F.col("valid_from"), F.col("valid_to"),
                                F.col("is_active"), as_of))


def rules_for_parts(rules: DataFrame, parts: DataFrame) -> DataFrame:
    """Rule rows whose part is active in ``parts``; a semi join, so part repeats do not multiply
    (and need no de-duplication first)."""
    active = parts.where(F.col("is_active")).select("part_number")
    return rules.join(active, "part_number", "left_semi").select(*rules.columns)


def specificity(bm: str = "bm_type", br: str = "br_type") -> F.Column:
    """Specificity class of a rule from its wildcards; disjoint and complete."""
    b, r = F.col(bm).isNotNull(), F.col(br).isNotNull()
    return (F.when(b & r, "exact").when(b, "bm_only").when(r, "br_only")
            .otherwise("model_only"))


def normalize_options(col: str) -> F.Column:
    """Option list as a set: null becomes empty, repeats and order are dropped."""
    return F.array_sort(F.array_distinct(
        F.coalesce(F.col(col), F.array().cast("array<string>"))))


def fitting_rules(parts: DataFrame, rules: DataFrame, as_of,
                  classes: tuple[str, ...] = SPECIFICITY_CLASSES) -> DataFrame:
    """The build side of the match: rules in force for active parts, projected to
    their match columns with options as sets.

    A null ``model_type`` matches nothing, so such rules are dropped here.
    Repeated rule rows are kept: they can only repeat output rows, which the
    match de-duplication removes anyway, so no shuffle is spent on them here.
    """
    r = rules_for_parts(rules_in_force(rules, as_of), parts)
    r = r.where(F.col("model_type").isNotNull())
    if tuple(classes) != SPECIFICITY_CLASSES:
        r = r.where(specificity().isin(list(classes)))
    return r.select(
        F.col("model_type").alias("rule_model"),
        F.col("bm_type").alias("rule_bm"),
        F.col("br_type").alias("rule_br"),
        F.col("market_code").alias("rule_market"),
        "fitment_position", "part_number",
        F.col("rule_id").alias("matched_rule_id"),
        F.col("rule_version").alias("matched_rule_version"),
        normalize_options("required_options").alias("required_options"),
    )


def vehicle_probes(vehicles: DataFrame,
                   classes: tuple[str, ...] = SPECIFICITY_CLASSES) -> DataFrame:
    """One row per vehicle row and wildcard probe key ``(probe_bm, probe_br, probe_market)``.

    A key slot is produced only when the vehicle has the codes it needs, so a
    vehicle's null never acts as a wildcard and no probe is repeated: BM/BR
    give up to four slots and the market two (the vehicle's own and "any").
    Keying the market too means a market-specific rule is only paired with
    vehicles of its market, instead of being tested against all of them.
    """
    bm, br, mk = F.col("bm_type"), F.col("br_type"), F.col("market_code")
    slots = {
        "exact": F.when(bm.isNotNull() & br.isNotNull(),
                        F.struct(bm.alias("probe_bm"), br.alias("probe_br"))),
        "bm_only": F.when(bm.isNotNull(),
                          F.struct(bm.alias("probe_bm"), _null_str().alias("probe_br"))),
        "br_only": F.when(br.isNotNull(),
                          F.struct(_null_str().alias("probe_bm"), br.alias("probe_br"))),
        "model_only": F.struct(_null_str().alias("probe_bm"), _null_str().alias("probe_br")),
    }
    probes = F.filter(F.array(*[slots[c] for c in classes]), lambda x: x.isNotNull())
    markets = F.when(mk.isNotNull(), F.array(mk, _null_str())).otherwise(F.array(_null_str()))
    return (vehicles.where(F.col("model_type").isNotNull())
            .withColumn("installed_options", F.coalesce("installed_options", F.array().cast("array<string>")))
            .withColumn("installed_bits", option_bits(F.col("installed_options")))  # once per vehicle, before it is expanded
            .select("vin", "market_code", "model_type", "installed_options", "installed_bits",
                    F.explode(probes).alias("probe"), markets.alias("_markets"))
            .select("vin", "market_code", "model_type", "installed_options", "installed_bits",
                    "probe.probe_bm", "probe.probe_br", F.explode("_markets").alias("probe_market")))


def _fit_condition(v: DataFrame, r: DataFrame) -> F.Column:
    return ((v["model_type"] == r["rule_model"])
            & v["probe_bm"].eqNullSafe(r["rule_bm"])
            & v["probe_br"].eqNullSafe(r["rule_br"])
            & v["probe_market"].eqNullSafe(r["rule_market"])
            & (r["required_bits"].bitwiseAND(F.bitwise_not(v["installed_bits"])) == 0)
            & has_all_options(r["required_options"], v["installed_options"]))


def match_lineage(pairs: DataFrame, *extra: str) -> DataFrame:
    """Project fitting pairs to the match columns: the vehicle's market, the
    rule's position, id and version, and ``is_applicable = true`` (plus ``extra``)."""
    return pairs.select("vin", "part_number", "market_code", "fitment_position",
                        F.lit(True).alias("is_applicable"),
                        "matched_rule_id", "matched_rule_version", *extra)


def _rule_key() -> F.Column:
    """64-bit key of a rule's output identity (part, position, id, version).

    Nulls are hashed with an explicit flag so that a null never collides with
    a shifted neighbour; exactness on the actual rules is checked before use.
    """
    pos = F.col("fitment_position")
    return F.xxhash64("part_number", F.coalesce(pos, F.lit("")), pos.isNull(),
                      "matched_rule_id", "matched_rule_version")


def _size_and_clash(r: DataFrame, *identity: str) -> tuple[int, bool]:
    """Number of rules, and whether rules that differ in ``identity`` share a ``rule_key``."""
    of = F.struct(*identity)
    return tuple(r.groupBy("rule_key")
                 .agg(F.count(F.lit(1)).alias("n"), (~F.min(of).eqNullSafe(F.max(of))).alias("clash"))
                 .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("clash"), F.lit(False))).first())


def keys_per_vehicle(vehicles: DataFrame, r: DataFrame, classes: tuple[str, ...] = SPECIFICITY_CLASSES,
                     partitions: int | None = None) -> DataFrame:
    """``(vin, market_code, rule_key)``, once for every key of the rules that fit a vehicle; broadcasts the rules."""
    tested = ["rule_model", "rule_bm", "rule_br", "rule_market", "required_options"]
    sets = r.groupBy(*tested).agg(F.collect_set("rule_key").alias("rule_keys"))
    fits = join_rules(snapshots_by_vin(vehicles, partitions), sets, True, classes)
    return (fits.groupBy("vin", "market_code")
            .agg(F.array_distinct(F.flatten(F.collect_list("rule_keys"))).alias("rule_keys"))
            .select("vin", "market_code", F.explode("rule_keys").alias("rule_key")))


def snapshots_by_vin(vehicles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct vehicle snapshots, hash-partitioned by VIN.

    Repeats are combined before the shuffle, so a VIN that is repeated very
    often does not fill one task. Without ``partitions`` there is one for
    every ``VEHICLES_PER_TASK`` rows, and no fewer than the session's number.
    """
    if partitions is None:
        partitions = max(shuffle_partitions(vehicles.sparkSession), vehicles.count() // VEHICLES_PER_TASK + 1)
    return (vehicles.select("vin", "market_code", "model_type", "bm_type", "br_type", "installed_options")
            .distinct().repartition(partitions, "vin"))


def join_rules(vehicles: DataFrame, r: DataFrame, broadcast: bool,
                classes: tuple[str, ...] = SPECIFICITY_CLASSES,
                salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Vehicle probes joined to the rules that fit them, by broadcast or by a salted shuffle."""
    v = vehicle_probes(vehicles, classes)
    r = r.withColumn("required_bits", option_bits(F.col("required_options")))
    if broadcast:
        return v.join(F.broadcast(r), _fit_condition(v, r), "inner")
    v = v.withColumn("salt", salt_column("vin", salt_buckets))
    rs = replicate_for_salt(r, salt_buckets, "rule_salt")
    return v.join(rs, _fit_condition(v, rs) & (v["salt"] == rs["rule_salt"]), "inner")


def fitting_pairs(parts: DataFrame, vehicles: DataFrame, rules: DataFrame, as_of,
                  broadcast_rules: bool | None = None,
                  classes: tuple[str, ...] = SPECIFICITY_CLASSES,
                  partitions: int | None = None,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  salt_buckets: int = DEFAULT_SALT_BUCKETS,
                  prepartition: bool = True) -> DataFrame:
    """All fitting (vehicle row, rule row) pairs as match rows, before de-duplication.

    Use this when only a coarser grain is needed (for instance distinct
    (vin, part, market)): the one de-duplication at that grain then replaces
    the detail one.

    ``broadcast_rules=None`` broadcasts the rules when they have at most
    ``max_broadcast_rows`` rows; ``True`` forces it and ``False`` forces the
    shuffled join, whose hot keys are split over ``salt_buckets`` salts.
    ``prepartition`` hash-partitions vehicles by VIN first so that a later
    de-duplication or per-VIN aggregation needs no further shuffle.
    """
    r = fitting_rules(parts, rules, as_of, classes)
    if broadcast_rules is None:
        broadcast_rules = has_at_most(r, max_broadcast_rows)
    if prepartition and broadcast_rules:
        vehicles = snapshots_by_vin(vehicles, partitions)
    return match_lineage(join_rules(vehicles, r, broadcast_rules, classes, salt_buckets))


def match_fitment(parts: DataFrame, vehicles: DataFrame, rules: DataFrame, as_of,
                  broadcast_rules: bool | None = None,
                  classes: tuple[str, ...] = SPECIFICITY_CLASSES,
                  partitions: int | None = None,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Every distinct (vehicle, part, market, position, rule, version) match in
    force on ``as_of``; options as for :func:`fitting_pairs`.

    With broadcast rules, pairs are de-duplicated on (vin, market, rule key),
    a 64-bit key of the rule's part, position, id and version that was checked
    to be collision-free on the rules at hand; the rule's columns are then
    looked up from the same broadcast rule table. Otherwise the six columns
    are de-duplicated directly.
    """
    identity = ["part_number", "fitment_position", "matched_rule_id", "matched_rule_version"]
    r = fitting_rules(parts, rules, as_of, classes).withColumn("rule_key", _rule_key())
    size, clash = _size_and_clash(r, *identity)
    if broadcast_rules is None:
        broadcast_rules = size <= max_broadcast_rows
    if clash or not broadcast_rules:
        if broadcast_rules:
            vehicles = snapshots_by_vin(vehicles, partitions)
        return match_lineage(join_rules(vehicles, r, broadcast_rules, classes, salt_buckets)).distinct()
    attrs = r.select("rule_key", *identity).distinct()
    return match_lineage(keys_per_vehicle(vehicles, r, classes, partitions).join(F.broadcast(attrs), "rule_key"))


def fitting_pairs_on_dates(parts: DataFrame, vehicles: DataFrame, rules: DataFrame,
                           dates: list[str], partitions: int | None = None,
                           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Fitting pairs for several as-of dates in one pass, with an ``as_of`` column.

    The rules in force are tagged with every date they are in force on, so the
    vehicles are scanned, shuffled and probed once for all dates.
    """
    tags = F.explode(F.array(*[F.lit(d).cast("date") for d in dates]))
    tagged = rules.select("*", tags.alias("as_of")).where(
        in_force(F.col("valid_from"), F.col("valid_to"), F.col("is_active"), F.col("as_of")))
    r = rules_for_parts(tagged, parts).where(F.col("model_type").isNotNull()).select(
        F.col("model_type").alias("rule_model"), F.col("bm_type").alias("rule_bm"),
        F.col("br_type").alias("rule_br"), F.col("market_code").alias("rule_market"),
        "fitment_position", "part_number", F.col("rule_id").alias("matched_rule_id"),
        F.col("rule_version").alias("matched_rule_version"),
        normalize_options("required_options").alias("required_options"), "as_of")
    broadcast = has_at_most(r, max_broadcast_rows)
    pairs = join_rules(snapshots_by_vin(vehicles, partitions) if broadcast else vehicles, r, broadcast)
    return match_lineage(pairs, "as_of")


def dates_apart(r: DataFrame, n: int) -> DataFrame:
    """Rules with ``on_dates`` split, so that two rows of a part have either the same of the ``n`` dates or none in common."""
    bit, masks = F.col("_bit"), F.collect_set("on_dates")
    together = (r.groupBy("part_number").agg(F.sort_array(masks).alias("_masks"))
                .select("part_number", "_masks", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_bit"))
                .groupBy("part_number", F.filter("_masks", lambda mask: F.getbit(mask, bit) == 1).alias("_held_by"))
                .agg(F.sum(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_dates")))
    return (r.join(together.select("part_number", "_dates"), "part_number")
            .where(F.col("on_dates").bitwiseAND(F.col("_dates")) != 0)
            .withColumn("on_dates", F.col("_dates")).select(*r.columns))


def fitting_parts_on_dates(parts: DataFrame, vehicles: DataFrame, rules: DataFrame,
                           dates: list[str], partitions: int | None = None,
                           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                           one_row: bool = True) -> DataFrame:
    """``(vin, part_number, market_code, on_dates)``: fitting parts without the rules behind them.

    Bit i of ``on_dates`` is set where the part fits on ``dates[i]``. Rules that
    differ only in position, version or dates are merged before the join, so
    several dates cost one join of about the size of one. A vehicle, part and
    market has one row; without ``one_row`` it may have several, with no date in
    common, which is enough to count vehicles per date and much cheaper.
    """
    on_dates = sum((F.when(in_force(F.col("valid_from"), F.col("valid_to"), F.col("is_active"), d),
                           F.lit(1 << i)).otherwise(F.lit(0)) for i, d in enumerate(dates)), F.lit(0))
    r = (rules_for_parts(rules.withColumn("on_dates", on_dates.cast("long")), parts)
         .where((F.col("on_dates") != 0) & F.col("model_type").isNotNull())
         .groupBy(F.col("model_type").alias("rule_model"), F.col("bm_type").alias("rule_bm"),
                  F.col("br_type").alias("rule_br"), F.col("market_code").alias("rule_market"),
                  "part_number", normalize_options("required_options").alias("required_options"))
         .agg(F.bit_or("on_dates").alias("on_dates")))
    if len(dates) > 1 and not one_row:
        r = dates_apart(r, len(dates))
    r = r.withColumn("rule_key", F.xxhash64("part_number", "on_dates"))
    size, clash = _size_and_clash(r, "part_number", "on_dates")
    broadcast = size <= max_broadcast_rows
    if (len(dates) == 1 or not one_row) and broadcast and not clash:
        named = F.broadcast(r.select("rule_key", "part_number", "on_dates").distinct())
        return (keys_per_vehicle(vehicles, r, partitions=partitions).join(named, "rule_key")
                .select("vin", "part_number", "market_code", "on_dates"))
    # A part may fit on several dates by different rules, so the dates of its rows are combined.
    pairs = join_rules(snapshots_by_vin(vehicles, partitions) if broadcast else vehicles, r, broadcast)
    return pairs.groupBy("vin", "part_number", "market_code").agg(F.bit_or("on_dates").alias("on_dates"))


def match_changes(parts: DataFrame, vehicles: DataFrame, rules: DataFrame,
                  before: str, after: str) -> DataFrame:
    """Matches gained (``added``) or lost (``removed``) from ``before`` to ``after``.

    Only rules with a row that is in force on one of the dates alone can make
    a difference, so the others are left out. Both dates are matched in one
    pass; each detail row is grouped over the two dates (nulls compare equal in
    grouping), and rows found on one date only are reported.
    """
    from ..sources.schemas import MATCH_COLUMNS
    on = [F.coalesce(in_force(F.col("valid_from"), F.col("valid_to"), F.col("is_active"), d), F.lit(False))
          for d in (before, after)]
    identity = ["part_number", "rule_id", "rule_version"]
    rules = rules.join(rules.where(on[0] != on[1]).select(*identity), identity, "left_semi").select(*rules.columns)
    pairs = fitting_pairs_on_dates(parts, vehicles, rules, [before, after])
    b = F.lit(before).cast("date")
    return (pairs.groupBy(*MATCH_COLUMNS)
            .agg(F.min("as_of").alias("_lo"), F.max("as_of").alias("_hi"))
            .where(F.col("_lo") == F.col("_hi"))
            .select(*MATCH_COLUMNS, F.when(F.col("_lo") == b, F.lit("removed"))
                    .otherwise(F.lit("added")).alias("side")))


def union_matches(*match_sets: DataFrame) -> DataFrame:
    """Union by name of match sets (for instance the four specificity classes), de-duplicated."""
    if not match_sets:
        raise ValueError("union_matches needs at least one match set")
    out = match_sets[0]
    for m in match_sets[1:]:
        out = out.unionByName(m)
    return out.distinct()


def rule_specificity_counts(rules: DataFrame, as_of) -> DataFrame:
    """Rules in force per specificity class: rows, distinct (id, version), wildcard-market rows."""
    return (rules_in_force(rules, as_of)
            .withColumn("specificity", specificity())
            .groupBy("specificity")
            .agg(F.count(F.lit(1)).alias("rule_rows"),
                 F.count_distinct("rule_id", "rule_version").alias("distinct_rules"),
                 F.count_if(F.col("market_code").isNull()).alias("wildcard_market_rows")))


def rules_with_rivals(rules: DataFrame, as_of) -> DataFrame:
    """Rules in force whose part and position another rule or version in force has too; only their matches can overlap."""
    live = rules_in_force(rules, as_of)
    shared = (live.groupBy(F.col("part_number").alias("_part"), F.col("fitment_position").alias("_position"))
              .agg(F.count_distinct(F.struct("rule_id", "rule_version")).alias("_rules")).where("_rules > 1"))
    return live.join(shared, (F.col("part_number") == F.col("_part"))
                     & F.col("fitment_position").eqNullSafe(F.col("_position")), "left_semi")


def rule_overlaps(matches: DataFrame) -> DataFrame:
    """Matches of vehicles that get one part at one position from several rules or versions.

    ``rule_count`` and ``version_count`` are the distinct rules and rule
    versions of the vehicle, part, market and position. A group holds at most
    the rules of one part, so listing them stays small.
    """
    group = ["vin", "part_number", "market_code", "fitment_position"]
    rule = ["matched_rule_id", "matched_rule_version"]
    return (matches.select(*group, *rule).distinct().groupBy(*group)
            .agg(F.collect_list(F.struct(*rule)).alias("_rules"),
                 F.size(F.collect_set("matched_rule_id")).cast("bigint").alias("rule_count"),
                 F.count(F.lit(1)).alias("version_count"))
            .where(F.col("version_count") > 1)
            .select(*group, F.inline("_rules"), "rule_count", "version_count"))
