"""Yearly analytics over the student records.

All of them start from the same shape: present students aggregated per
(municipality, year) or per (state, year) with partial aggregation, which
shrinks billions of records to a table bounded by codes x years before any
join, window or self-join runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.rules import classify_three_way, mean_score, round_half_even, valid_score
from litlake.operators.register import known_codes, latest_targets, with_state
from litlake.operators.students import (
    attendance,
    entity_period_stats,
    filter_present,
    with_state_code,
)
from litlake.plans.gold import MEAN_SQL, PRESENT_SQL, SCORE_SQL, STATUS_SQL
from litlake.sources.tables import Tables


def registered_period_stats(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per (code, year) statistics of present students, for codes in the register.

    The semi-join runs after aggregation, against the distinct register
    codes, so register repeats never repeat a row.
    """
    return entity_period_stats(students).join(known_codes(municipalities), "co_municipio", "left_semi")


def _rate(met: str, scored: str):
    return F.when(F.col(scored) > 0, F.lit(100.0) * F.col(met) / F.col(scored))


def with_previous_year(rows: DataFrame, value: str, previous: str) -> DataFrame:
    """Rows whose code has a row one year earlier too, with that row's ``value`` as ``previous``.

    There is one row per code and year, so a code's window holds a handful
    of rows and the statistics are computed once.
    """
    w = Window.partitionBy("co_municipio").orderBy("ano")
    before = rows.withColumns({previous: F.lag(value).over(w), "_year_before": F.lag("ano").over(w)})
    return before.where(F.col("_year_before") == F.col("ano") - 1).drop("_year_before")


def year_over_year(stats: DataFrame) -> DataFrame:
    """Change of each code's mean from year y - 1 to year y (both means must exist)."""
    means = stats.filter(F.col("mean").isNotNull()).select("co_municipio", "ano", F.col("mean").alias("media_atual"))
    return with_previous_year(means, "media_atual", "media_anterior").select(
        "co_municipio", "ano", "media_anterior", "media_atual",
        (F.col("media_atual") - F.col("media_anterior")).alias("variacao"),
    )


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each registered municipality's mean score from one year to the next."""
    t = Tables(spark, root)
    return year_over_year(registered_period_stats(t.student_scores, t.municipalities))


def municipality_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Rank municipalities within their state by mean score, per year (ties share a position)."""
    t = Tables(spark, root)
    stats = entity_period_stats(t.student_scores).filter(F.col("mean").isNotNull())
    ranked = with_state(stats, t.states)
    w = Window.partitionBy("state_sg_uf", "ano").orderBy(F.col("mean").desc())
    return ranked.select(
        F.col("state_sg_uf").alias("sg_uf"), "ano", "co_municipio",
        F.col("mean").alias("media"), F.rank().over(w).cast("int").alias("posicao"),
    )


def state_period_scores(students: DataFrame, states: DataFrame) -> DataFrame:
    """Per (state, year): student-weighted mean, scored rows and rows at or above the cutoff."""
    s = valid_score("vl_proficiencia_lp")
    agg = (
        with_state_code(filter_present(students))
        .groupBy("uf_code", "ano")
        .agg(
            mean_score(s).alias("mean"),
            F.count(s).alias("scored"),
            F.count_if(s >= F.lit(config.CUTOFF)).alias("met"),
        )
    )
    st = F.broadcast(states.select(F.col("co_uf").alias("uf_code"), "sg_uf"))
    return agg.join(st, "uf_code")


def state_ranking_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rank states each year by their student-weighted mean score."""
    t = Tables(spark, root)
    st = state_period_scores(t.student_scores, t.states).filter(F.col("mean").isNotNull())
    w = Window.partitionBy("ano").orderBy(F.col("mean").desc())
    return st.select("ano", "sg_uf", F.col("mean").alias("media"), F.rank().over(w).cast("int").alias("posicao"))


def national_indicator_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: children assessed, mean score and share at or above the cutoff (any code)."""
    t = Tables(spark, root)
    s = valid_score("vl_proficiencia_lp")
    return (
        filter_present(t.student_scores, require_code=False)
        .groupBy("ano")
        .agg(
            F.count("id_aluno").alias("alunos"),
            mean_score(s).alias("media"),
            F.count_if(s >= F.lit(config.CUTOFF)).alias("met"),
            F.count(s).alias("scored"),
        )
        .select("ano", "alunos", "media", _rate("met", "scored").alias("taxa_alfabetizados"))
    )


def attendance_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Attendance per municipality and year: records, present, absent, unrecorded, rate."""
    t = Tables(spark, root)
    return attendance(t.student_scores)


def state_target_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each state's achieved literacy rate per year against its target."""
    t = Tables(spark, root)
    achieved = state_period_scores(t.student_scores, t.states).select(
        "sg_uf", "ano", _rate("met", "scored").alias("taxa_atingida")
    )
    targets = t.state_targets.select("sg_uf", "ano", F.col("pc_meta_alfabetizacao").alias("meta"))
    return targets.join(achieved, ["sg_uf", "ano"], "left").select(
        "sg_uf", "ano", "taxa_atingida", "meta", (F.col("taxa_atingida") - F.col("meta")).alias("diferenca")
    )


def consecutive_below(stats: DataFrame, latest_year) -> DataFrame:
    """Codes below the cutoff in ``latest_year`` and the length of that run backwards.

    A year counts while the code's mean exists and is below the cutoff;
    the first year that fails (or is missing) ends the run.  Ranking the
    below-cutoff years from the latest down, a year is in the run exactly
    when ``ano + rank - 1`` still equals the latest year.
    """
    below = stats.filter(F.col("mean") < F.lit(config.CUTOFF)).select("co_municipio", "ano", "mean")
    w = Window.partitionBy("co_municipio").orderBy(F.col("ano").desc())
    ranked = below.withColumn("rn", F.row_number().over(w))
    in_run = (F.col("ano") + F.col("rn") - F.lit(1)) == latest_year
    return (
        ranked.groupBy("co_municipio")
        .agg(
            F.count_if(in_run).cast("int").alias("anos_consecutivos"),
            F.max(F.when(F.col("ano") == latest_year, F.col("mean"))).alias("media_ultimo_ano"),
        )
        .filter(F.col("media_ultimo_ano").isNotNull())
    )


def persistent_below(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities below the cutoff in the latest year, and for how many years in a row."""
    t = Tables(spark, root)
    latest = t.student_scores.select(F.max("ano")).scalar()
    return consecutive_below(registered_period_stats(t.student_scores, t.municipalities), latest)


def top_per_year(stats: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` codes with the highest mean in each year, numbered from 1.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so only ``k`` rows per year and task are exchanged.
    """
    w = Window.partitionBy("ano").orderBy(F.col("mean").desc(), F.col("co_municipio").asc())
    return (
        stats.filter(F.col("mean").isNotNull())
        .withColumn("posicao", F.row_number().over(w))
        .filter(F.col("posicao") <= k)
        .select(
            "ano", F.col("posicao").cast("int").alias("posicao"), "co_municipio",
            round_half_even("mean", 2).alias("proficiencia_media"),
        )
    )


def top_entities_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The 15 registered municipalities with the highest mean score in each year."""
    t = Tables(spark, root)
    return top_per_year(registered_period_stats(t.student_scores, t.municipalities))


# Quantile sketches keep rank error within n / QUANTILE_ACCURACY (0.1% of the group), ten times
# inside the 1% tolerance the estimates promise.
QUANTILE_ACCURACY = 1000


def approx_distinct_students(spark: SparkSession, root: str) -> DataFrame:
    """Per year: a HyperLogLog++ estimate of distinct students (1% relative error) and exact rows."""
    t = Tables(spark, root)
    return t.student_scores.groupBy("ano").agg(
        F.approx_count_distinct("id_aluno", 0.01).alias("estimativa"),
        F.count(F.lit(1)).alias("linhas"),
    )


def approx_score_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile scores per state and year.

    ``percentile_approx`` keeps a mergeable quantile summary per group
    (rank error at most n / accuracy), aggregated partially per task, so a
    state holding a large share of all children costs no more than others.
    """
    t = Tables(spark, root)
    s = valid_score("vl_proficiencia_lp")
    agg = (
        with_state_code(filter_present(t.student_scores))
        .groupBy("uf_code", "ano")
        .agg(
            F.count(s).alias("n"),
            F.percentile_approx(s, [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .filter(F.col("n") > 0)
    )
    st = F.broadcast(t.states.select(F.col("co_uf").alias("uf_code"), "sg_uf"))
    return agg.join(st, "uf_code").select(
        "sg_uf", "ano", "n",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def approx_median_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median score per registered municipality and year."""
    t = Tables(spark, root)
    s = valid_score("vl_proficiencia_lp")
    agg = (
        filter_present(t.student_scores)
        .groupBy("co_municipio", "ano")
        .agg(F.count(s).alias("n"), F.percentile_approx(s, 0.5, QUANTILE_ACCURACY).alias("mediana"))
        .filter(F.col("n") > 0)
    )
    return agg.join(known_codes(t.municipalities), "co_municipio", "left_semi").select(
        "co_municipio", "ano", "n", "mediana"
    )


def municipal_target_gap(students: DataFrame, municipalities: DataFrame, targets: DataFrame) -> DataFrame:
    """Achieved literacy rate per registered municipality and year against its current target."""
    stats = registered_period_stats(students, municipalities)
    current = latest_targets(targets).select("co_municipio", "ano", F.col("pc_meta_alfabetizacao").alias("meta"))
    return stats.join(current, ["co_municipio", "ano"], "left").select(
        "co_municipio", "ano", _rate("met", "scored").alias("taxa_atingida"), "meta",
        (_rate("met", "scored") - F.col("meta")).alias("diferenca"),
    )


def join_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's achieved literacy rate per year, its target and the gap."""
    t = Tables(spark, root)
    return municipal_target_gap(t.student_scores, t.municipalities, t.municipal_targets)


def transitions(stats: DataFrame) -> DataFrame:
    """Status in year y - 1 and y for codes with present students in both years."""
    status = stats.select("co_municipio", "ano", classify_three_way("mean").alias("status_atual"))
    return with_previous_year(status, "status_atual", "status_anterior").select(
        "co_municipio", "ano", "status_anterior", "status_atual",
        (F.col("status_anterior") != F.col("status_atual")).alias("mudou"),
    )


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Registered municipalities that crossed the cutoff from one year to the next, up or down."""
    t = Tables(spark, root)
    return transitions(registered_period_stats(t.student_scores, t.municipalities))


def missing_years(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Registered codes and assessment years with no present student.

    The set of years is a scalar subquery (bounded by the number of
    years), exploded beside each distinct code; an anti-join against the
    present (code, year) pairs leaves the gaps.  No cross join is planned.
    """
    years = students.select(F.array_sort(F.collect_set("ano"))).scalar()
    grid = known_codes(municipalities).select("co_municipio", F.explode(years).alias("ano"))
    present = filter_present(students).select("co_municipio", "ano").distinct()
    return grid.join(present, ["co_municipio", "ano"], "left_anti")


def missing_municipality_years(spark: SparkSession, root: str) -> DataFrame:
    """Registered municipalities with no assessed student in a year."""
    t = Tables(spark, root)
    return missing_years(t.student_scores, t.municipalities)


# Equivalent DuckDB statements, over views named after the tables, stating what the jobs return.

REGISTERED_STATS_SQL = f"""
  SELECT co_municipio, ano, {MEAN_SQL} AS mean, count({SCORE_SQL}) AS scored,
         count(CASE WHEN {SCORE_SQL} >= 743.0 THEN 1 END) AS met
  FROM student_scores
  WHERE {PRESENT_SQL} AND co_municipio IN (SELECT co_municipio FROM municipalities)
  GROUP BY co_municipio, ano"""
ALL_CODE_STATS_SQL = f"""
  SELECT co_municipio, ano, {MEAN_SQL} AS mean
  FROM student_scores WHERE {PRESENT_SQL} GROUP BY co_municipio, ano"""
STATE_SCORES_SQL = f"""
  SELECT st.sg_uf, a.ano, a.mean, a.scored, a.met FROM (
    SELECT CAST(floor(co_municipio / 100000) AS INTEGER) AS uf, ano, {MEAN_SQL} AS mean,
           count({SCORE_SQL}) AS scored, count(CASE WHEN {SCORE_SQL} >= 743.0 THEN 1 END) AS met
    FROM student_scores WHERE {PRESENT_SQL} GROUP BY 1, 2) a
  JOIN states st ON st.co_uf = a.uf"""

YEAR_OVER_YEAR_SQL = f"""
WITH s AS ({REGISTERED_STATS_SQL})
SELECT c.co_municipio, c.ano, p.mean AS media_anterior, c.mean AS media_atual, c.mean - p.mean AS variacao
FROM s c JOIN s p ON c.co_municipio = p.co_municipio AND c.ano = p.ano + 1
WHERE c.mean IS NOT NULL AND p.mean IS NOT NULL"""

RANK_IN_STATE_SQL = f"""
WITH s AS ({ALL_CODE_STATS_SQL})
SELECT st.sg_uf, s.ano, s.co_municipio, s.mean AS media,
       CAST(rank() OVER (PARTITION BY st.sg_uf, s.ano ORDER BY s.mean DESC) AS INTEGER) AS posicao
FROM s JOIN states st ON st.co_uf = CAST(floor(s.co_municipio / 100000) AS INTEGER)
WHERE s.mean IS NOT NULL"""

STATE_RANKING_SQL = f"""
WITH s AS ({STATE_SCORES_SQL})
SELECT ano, sg_uf, mean AS media, CAST(rank() OVER (PARTITION BY ano ORDER BY mean DESC) AS INTEGER) AS posicao
FROM s WHERE mean IS NOT NULL"""

NATIONAL_INDICATOR_SQL = f"""
SELECT ano, count(id_aluno) AS alunos, {MEAN_SQL} AS media,
       CASE WHEN count({SCORE_SQL}) > 0 THEN 100.0 * count(CASE WHEN {SCORE_SQL} >= 743.0 THEN 1 END) / count({SCORE_SQL}) END
         AS taxa_alfabetizados
FROM student_scores WHERE in_presenca_lp = 1 GROUP BY ano"""

ATTENDANCE_SQL = """
SELECT co_municipio, ano, count(*) AS registros, count(CASE WHEN in_presenca_lp = 1 THEN 1 END) AS presentes,
       count(CASE WHEN in_presenca_lp = 0 THEN 1 END) AS ausentes, count(CASE WHEN in_presenca_lp IS NULL THEN 1 END) AS sem_registro,
       count(CASE WHEN in_presenca_lp = 1 THEN 1 END) / count(*) AS taxa_presenca
FROM student_scores WHERE co_municipio IS NOT NULL GROUP BY co_municipio, ano"""

STATE_TARGET_GAP_SQL = f"""
WITH s AS ({STATE_SCORES_SQL}),
r AS (SELECT sg_uf, ano, CASE WHEN scored > 0 THEN 100.0 * met / scored END AS taxa FROM s)
SELECT t.sg_uf, t.ano, r.taxa AS taxa_atingida, t.pc_meta_alfabetizacao AS meta,
       r.taxa - t.pc_meta_alfabetizacao AS diferenca
FROM state_targets t LEFT JOIN r ON r.sg_uf = t.sg_uf AND r.ano = t.ano"""

PERSISTENT_BELOW_SQL = f"""
WITH s AS ({REGISTERED_STATS_SQL}),
latest AS (SELECT max(ano) AS l FROM student_scores),
below AS (SELECT co_municipio, ano, mean FROM s WHERE mean < 743.0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY co_municipio ORDER BY ano DESC) AS rn FROM below)
SELECT co_municipio, CAST(count(CASE WHEN ano + rn - 1 = (SELECT l FROM latest) THEN 1 END) AS INTEGER) AS anos_consecutivos,
       max(CASE WHEN ano = (SELECT l FROM latest) THEN mean END) AS media_ultimo_ano
FROM ranked GROUP BY co_municipio
HAVING max(CASE WHEN ano = (SELECT l FROM latest) THEN mean END) IS NOT NULL"""

TOP_PER_YEAR_SQL = f"""
WITH s AS ({REGISTERED_STATS_SQL}),
r AS (SELECT ano, co_municipio, mean,
             row_number() OVER (PARTITION BY ano ORDER BY mean DESC, co_municipio) AS pos
      FROM s WHERE mean IS NOT NULL)
SELECT ano, CAST(pos AS INTEGER) AS posicao, co_municipio, round_even(mean * 100, 0) / 100 AS proficiencia_media
FROM r WHERE pos <= 15"""

JOIN_TARGETS_SQL = f"""
WITH s AS ({REGISTERED_STATS_SQL}),
t AS (SELECT co_municipio, ano, pc_meta_alfabetizacao AS meta,
             row_number() OVER (PARTITION BY co_municipio, ano ORDER BY versao DESC) AS rn
      FROM municipal_targets),
r AS (SELECT co_municipio, ano, CASE WHEN scored > 0 THEN 100.0 * met / scored END AS taxa FROM s)
SELECT r.co_municipio, r.ano, r.taxa AS taxa_atingida, t.meta, r.taxa - t.meta AS diferenca
FROM r LEFT JOIN t ON t.co_municipio = r.co_municipio AND t.ano = r.ano AND t.rn = 1"""

STATUS_TRANSITIONS_SQL = f"""
WITH s AS (SELECT co_municipio, ano, {STATUS_SQL.format(v='mean')} AS status FROM ({REGISTERED_STATS_SQL}))
SELECT c.co_municipio, c.ano, p.status AS status_anterior, c.status AS status_atual,
       p.status <> c.status AS mudou
FROM s c JOIN s p ON c.co_municipio = p.co_municipio AND c.ano = p.ano + 1"""

MISSING_YEARS_SQL = f"""
WITH grid AS (
  SELECT co_municipio, unnest((SELECT list(DISTINCT ano) FROM student_scores)) AS ano
  FROM (SELECT DISTINCT co_municipio FROM municipalities)),
present AS (SELECT DISTINCT co_municipio, ano FROM student_scores WHERE {PRESENT_SQL})
SELECT g.co_municipio, g.ano FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.co_municipio = g.co_municipio AND p.ano = g.ano)"""
