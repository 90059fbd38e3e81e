"""Jobs over the payment ledger of serviced loans: loss given default, expected
loss of scored loans, moves between arrears states with a forecast, and the monthly record.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import is_finite
from creditlens.operators.dedup import latest_per_key
from creditlens.plans.common import CURRENT_LOANS_SQL, loans, materialize
from creditlens.sources.tables import cut_lineage, job_output_dir, read_payments, read_scores


#: About how many ledger entries a task takes, so that its memory does not grow with the ledger.
TASK_ENTRIES = 500_000


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries, repeated sends once, partitioned by loan.

    Copies of an entry belong to one loan, so the loan's partitioning serves both
    the removal of copies and all later work per loan: one shuffle in all.  A large ledger
    gets more partitions instead of larger ones.
    """
    payments = read_payments(spark, data_dir)
    parts = payments.count() // TASK_ENTRIES + 1
    if parts > spark.sparkContext.defaultParallelism:
        entries = payments.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), "loan_id")
    else:
        entries = payments.repartition("loan_id")
    return entries.dropDuplicates(["loan_id", "payment_id"])


def _finite_or_zero(c: str) -> Column:
    return F.when(is_finite(c), F.col(c)).otherwise(F.lit(0.0))


LOSS_GIVEN_DEFAULT_SQL = f"""WITH {CURRENT_LOANS_SQL},
p AS (SELECT DISTINCT ON (payment_id) * FROM loan_payments),
d AS (SELECT loan_id, min(paid_on) AS default_day FROM p
      WHERE kind = 'default' AND paid_on IS NOT NULL GROUP BY loan_id),
m AS (SELECT d.loan_id,
        coalesce(sum(p.principal) FILTER (WHERE p.paid_on <= d.default_day AND isfinite(p.principal)), 0) AS repaid,
        coalesce(sum(p.amount) FILTER (WHERE p.paid_on > d.default_day AND isfinite(p.amount)), 0) AS recovered
      FROM d JOIN p ON p.loan_id = d.loan_id GROUP BY d.loan_id)
SELECT class, count(*) AS defaults, sum(total_loan - repaid) AS outstanding, sum(recovered) AS recovered,
  CASE WHEN sum(total_loan - repaid) <> 0 THEN 1 - sum(recovered) / sum(total_loan - repaid) END AS loss_rate
FROM m JOIN current_loans c ON m.loan_id = c.loan_id
WHERE isfinite(total_loan) AND total_loan > 0 GROUP BY class"""


def _loss_rate() -> Column:
    """Share of the outstanding principal that was not recovered; NULL when none was outstanding."""
    return F.when(F.col("outstanding") != 0, 1 - F.col("recovered") / F.col("outstanding"))


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal outstanding at default, money recovered afterwards and loss rate per grade.

    A loan is in default from its first 'default' entry in the ledger.  Entries
    without a payment day count for nothing, missing sums of money count as 0.
    """
    declared = F.when(F.col("kind") == "default", F.col("paid_on"))
    entries = ledger(spark, data_dir).withColumn(
        "default_day", F.min(declared).over(Window.partitionBy("loan_id")))
    by_then = F.col("paid_on") <= F.col("default_day")
    per_loan = entries.where(F.col("default_day").isNotNull()).groupBy("loan_id").agg(
        F.sum(F.when(by_then, _finite_or_zero("principal")).otherwise(0.0)).alias("repaid"),
        F.sum(F.when(~by_then, _finite_or_zero("amount")).otherwise(0.0)).alias("recovered"))
    granted = loans(spark, data_dir, ["class", "total_loan"]).where(
        is_finite("total_loan") & (F.col("total_loan") > 0))
    return (per_loan.join(granted, "loan_id").groupBy("class")
            .agg(F.count(F.lit(1)).alias("defaults"),
                 F.sum(F.col("total_loan") - F.col("repaid")).alias("outstanding"),
                 F.sum("recovered").alias("recovered"))
            .withColumn("loss_rate", _loss_rate()))


EXPECTED_CREDIT_LOSS_SQL = f"""WITH lgd AS ({LOSS_GIVEN_DEFAULT_SQL}),
overall AS (SELECT CASE WHEN sum(outstanding) <> 0 THEN 1 - sum(recovered) / sum(outstanding) END AS rate FROM lgd),
{CURRENT_LOANS_SQL.replace('current_loans AS', 'cl AS')},
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, loan_id ORDER BY scored_at DESC) AS rn
        FROM loan_scores) WHERE rn = 1 AND probability BETWEEN 0 AND 1)
SELECT s.model, cl.class, count(*) AS loans, sum(total_loan) AS exposure,
  sum(probability * total_loan * coalesce(lgd.loss_rate, overall.rate)) AS expected_loss
FROM s JOIN cl ON s.loan_id = cl.loan_id CROSS JOIN overall
LEFT JOIN lgd ON lgd.class IS NOT DISTINCT FROM cl.class
WHERE isfinite(total_loan) AND total_loan > 0 GROUP BY s.model, cl.class"""


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of the scored loans per model and grade.

    Default probability times principal times the grade's loss rate; a grade
    without defaults takes the loss rate of all grades together.  Rates are joined
    after the aggregation, to one row per model and grade.
    """
    rates = cut_lineage(loss_given_default(spark, data_dir))
    overall = rates.agg(F.sum("outstanding").alias("outstanding"),
                        F.sum("recovered").alias("recovered")).select(_loss_rate().alias("overall"))
    scores = latest_per_key(read_scores(spark, data_dir).select("model", "loan_id", "probability", "scored_at"),
                            ["model", "loan_id"], [F.col("scored_at").desc_nulls_last()])
    granted = loans(spark, data_dir, ["class", "total_loan"]).where(
        is_finite("total_loan") & (F.col("total_loan") > 0))
    exposed = (scores.where(F.col("probability").between(0, 1)).join(granted, "loan_id")
               .groupBy("model", "class")
               .agg(F.count(F.lit(1)).alias("loans"), F.sum("total_loan").alias("exposure"),
                    F.sum(F.col("probability") * F.col("total_loan")).alias("at_risk")))
    rates = rates.select(F.col("class").alias("rated"), "loss_rate")
    return (exposed.join(rates, F.col("class").eqNullSafe(F.col("rated")), "left")
            .crossJoin(F.broadcast(overall))
            .select("model", "class", "loans", "exposure",
                    (F.col("at_risk") * F.coalesce("loss_rate", "overall")).alias("expected_loss")))


DELINQUENCY_ROLL_RATES_SQL = """WITH p AS (SELECT DISTINCT ON (payment_id) * FROM loan_payments),
i AS (SELECT loan_id, due_on, paid_on FROM p WHERE kind = 'instalment' AND due_on IS NOT NULL),
d AS (SELECT loan_id, min(paid_on) AS default_day FROM p WHERE kind = 'default' GROUP BY loan_id),
m AS (SELECT DISTINCT loan_id, last_day(due_on) AS month_end FROM i),
a AS (SELECT m.loan_id, m.month_end,
        count(*) FILTER (WHERE i.due_on <= m.month_end AND (i.paid_on IS NULL OR i.paid_on > m.month_end)) AS unpaid
      FROM m JOIN i ON m.loan_id = i.loan_id GROUP BY ALL),
s AS (SELECT a.loan_id, month_end, CASE WHEN default_day <= month_end THEN 'default'
        WHEN unpaid >= 3 THEN '3+' ELSE CAST(unpaid AS VARCHAR) END AS state
      FROM a LEFT JOIN d ON a.loan_id = d.loan_id),
n AS (SELECT state AS from_state, lead(state) OVER (PARTITION BY loan_id ORDER BY month_end) AS to_state FROM s)
SELECT from_state, to_state, count(*) AS moves,
  count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM n WHERE to_state IS NOT NULL GROUP BY from_state, to_state"""


def arrears_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's months with an instalment due, and its arrears at their end.

    Returns ``loan_id``, ``month`` (its first day), ``unpaid`` (instalments due and not paid by
    then) and ``state``: 'default' once the loan is declared in default, else '0', '1', '2' or
    '3+' unpaid instalments.

    An instalment adds one to the loan's arrears in the month it is due and takes
    it back in the month it is paid; the running sum is what is unpaid at a month's end.
    """
    instalment = F.col("kind") == "instalment"
    due, paid = F.trunc("due_on", "month"), F.trunc("paid_on", "month")

    def event(month: Column, change: int, is_due: bool, in_default: bool) -> Column:
        return F.struct(month.alias("month"), F.lit(change).alias("change"),
                        F.lit(is_due).alias("is_due"), F.lit(in_default).alias("in_default"))

    settled = F.when(paid.isNotNull(), F.greatest(due, paid))
    events = F.when(instalment & due.isNotNull(),
                    F.array(event(due, 1, True, False), event(settled, -1, False, False))).when(
        F.col("kind") == "default", F.array(event(paid, 0, False, True)))
    months = (ledger(spark, data_dir).select("loan_id", F.explode(events).alias("e")).select("loan_id", "e.*")
              .where(F.col("month").isNotNull())
              .groupBy("loan_id", "month")
              .agg(F.sum("change").alias("change"), F.max("is_due").alias("is_due"),
                   F.max("in_default").alias("in_default")))
    order = Window.partitionBy("loan_id").orderBy("month")
    unpaid = F.sum("change").over(order)
    state = (F.when(F.max("in_default").over(order), F.lit("default"))
             .when(unpaid >= 3, F.lit("3+")).otherwise(unpaid.cast("string")))
    return (months.select("loan_id", "month", "is_due", unpaid.alias("unpaid"), state.alias("state"))
            .where("is_due").drop("is_due"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between arrears states from one month with an instalment to the next."""
    order = Window.partitionBy("loan_id").orderBy("month")
    moves = (arrears_months(spark, data_dir)
             .select(F.col("state").alias("from_state"), F.lead("state").over(order).alias("to_state"))
             .where(F.col("to_state").isNotNull())
             .groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_state")))


#: States of a loan at a month's end, the last two of which it never leaves.
STATES = ["0", "1", "2", "3+", "default", "ended"]

DEFAULT_FORECAST_SQL = """WITH RECURSIVE p AS (SELECT DISTINCT ON (payment_id) * FROM loan_payments),
i AS (SELECT loan_id, due_on, paid_on FROM p WHERE kind = 'instalment' AND due_on IS NOT NULL),
d AS (SELECT loan_id, min(paid_on) AS default_day FROM p WHERE kind = 'default' GROUP BY loan_id),
m AS (SELECT DISTINCT loan_id, last_day(due_on) AS month_end FROM i),
a AS (SELECT m.loan_id, m.month_end,
        count(*) FILTER (WHERE i.due_on <= m.month_end AND (i.paid_on IS NULL OR i.paid_on > m.month_end)) AS unpaid
      FROM m JOIN i ON m.loan_id = i.loan_id GROUP BY ALL),
s AS (SELECT a.loan_id, month_end, default_day, CASE WHEN default_day <= month_end THEN 'default'
        WHEN unpaid >= 3 THEN '3+' ELSE CAST(unpaid AS VARCHAR) END AS state
      FROM a LEFT JOIN d ON a.loan_id = d.loan_id),
n AS (SELECT month_end, state, coalesce(lead(state) OVER (PARTITION BY loan_id ORDER BY month_end),
        CASE WHEN default_day IS NOT NULL THEN 'default' ELSE 'ended' END) AS next FROM s),
names AS (SELECT unnest(['0', '1', '2', '3+', 'default', 'ended']) AS state),
c AS (SELECT state, next, count(*) AS moves FROM n
      WHERE month_end < DATE '2021-12-01' AND state <> 'default' GROUP BY state, next),
r AS (SELECT state, next, moves / sum(moves) OVER (PARTITION BY state) AS rate FROM c
      UNION ALL SELECT state, state, 1.0 FROM names WHERE state NOT IN (SELECT state FROM c)),
f AS (SELECT 0 AS months_ahead, state, (SELECT count(*) FROM s WHERE month_end >= DATE '2021-12-01'
        AND month_end <= DATE '2021-12-31' AND s.state = names.state) * 1.0::DOUBLE AS loans FROM names
      UNION ALL SELECT months_ahead, state, loans FROM (
        SELECT f.months_ahead + 1 AS months_ahead, names.state, sum(CASE WHEN r.next = names.state
          THEN f.loans * r.rate ELSE 0 END)::DOUBLE AS loans
        FROM f JOIN r ON f.state = r.state CROSS JOIN names WHERE f.months_ahead < 12 GROUP BY ALL))
SELECT months_ahead, state, loans FROM f"""


def default_forecast(spark: SparkSession, data_dir: str, months: int = 12,
                     last_month: date = date(2021, 12, 1)) -> DataFrame:
    """How many of the loans running in ``last_month`` will be in arrears, in default or ended in later months.

    Past moves between the states of one month and the next give the chance of each move; the
    forecast applies them month by month.  A loan without a next month went to 'default' or 'ended'.
    Returns ``months_ahead`` (0 is the last month itself), ``state`` and ``loans``, for all ``STATES``.
    """
    declared = (ledger(spark, data_dir).where("kind = 'default' AND paid_on IS NOT NULL")
                .select("loan_id").distinct().withColumn("left_as", F.lit("default")))
    order = Window.partitionBy("loan_id").orderBy("month")
    moves = cut_lineage(arrears_months(spark, data_dir).withColumn("next", F.lead("state").over(order))
                        .join(declared, "loan_id", "left")
                        .groupBy("state", F.coalesce("next", "left_as", F.lit("ended")).alias("next"),
                                 (F.col("month") < F.lit(last_month)).alias("past"),
                                 (F.col("month") == F.lit(last_month)).alias("now"))
                        .agg(F.count(F.lit(1)).alias("loans")))
    # A few counts for each pair of states.
    counts = moves.collect()
    rates = {}
    for state in STATES:
        left = {r["next"]: r["loans"] for r in counts if r["past"] and r["state"] == state} if state != "default" else {}
        total = sum(left.values())
        rates[state] = {name: n / total for name, n in left.items()} if total else {state: 1.0}
    now = {state: float(sum(r["loans"] for r in counts if r["now"] and r["state"] == state)) for state in STATES}
    rows = []
    for ahead in range(months + 1):
        rows += [(ahead, state, now[state]) for state in STATES]
        now = {state: sum(now[before] * rates[before].get(state, 0.0) for before in STATES) for state in STATES}
    return spark.createDataFrame(rows, "months_ahead INT, state STRING, loans DOUBLE")


LOAN_PERFORMANCE_TAPE_SQL = f"""WITH {CURRENT_LOANS_SQL}, p AS (SELECT DISTINCT ON (payment_id) * FROM loan_payments),
m AS (SELECT loan_id, CAST(date_trunc('month', due_on) AS DATE) AS month FROM p WHERE due_on IS NOT NULL
      UNION SELECT loan_id, CAST(date_trunc('month', paid_on) AS DATE) FROM p WHERE paid_on IS NOT NULL),
t AS (SELECT m.loan_id, month, last_day(month) AS month_end,
  count(*) FILTER (WHERE kind = 'instalment' AND due_on BETWEEN month AND last_day(month)) AS due,
  coalesce(sum(amount) FILTER (WHERE isfinite(amount) AND paid_on BETWEEN month AND last_day(month)), 0) AS received,
  coalesce(sum(principal) FILTER (WHERE isfinite(principal) AND paid_on BETWEEN month AND last_day(month)), 0) AS principal,
  count(*) FILTER (WHERE kind = 'instalment' AND due_on <= last_day(month)
    AND (paid_on IS NULL OR paid_on > last_day(month))) AS unpaid,
  coalesce(sum(principal) FILTER (WHERE isfinite(principal) AND paid_on <= last_day(month)), 0) AS repaid,
  coalesce(bool_or(kind = 'default' AND paid_on <= last_day(month)), false) AS in_default
  FROM m JOIN p ON m.loan_id = p.loan_id GROUP BY ALL)
SELECT t.loan_id, month, due, round(received, 2) AS received, round(principal, 2) AS principal, unpaid,
  CASE WHEN isfinite(total_loan) THEN round(total_loan - repaid, 2) END AS balance, in_default
FROM t LEFT JOIN current_loans c ON t.loan_id = c.loan_id"""


def loan_performance_tape(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly record of every serviced loan, written as a table: what was due, received and still owed.

    A loan has a row for each month in which an instalment was due or money arrived.  ``unpaid``,
    ``balance`` and ``in_default`` are as of the month's end; missing amounts count as 0.  The balance is NULL
    for loans without a sound principal.
    """
    out = job_output_dir(spark, "loan_performance_tape", out_dir)
    due, paid, instalment = F.trunc("due_on", "month"), F.trunc("paid_on", "month"), F.col("kind") == "instalment"

    def event(month: Column, due: Column | int = 0, unpaid: Column | int = 0, received: Column | float = 0.0,
              principal: Column | float = 0.0, in_default: Column | bool = False) -> Column:
        values = {"due": due, "unpaid": unpaid, "received": received, "principal": principal, "in_default": in_default}
        return F.struct(month.alias("month"), *[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in values.items()])

    counted = F.coalesce(instalment, F.lit(False)).cast("int")
    # An instalment is unpaid from the month it is due to the one in which it is paid.
    events = F.array(event(due, due=counted, unpaid=counted),
                     event(paid, received=_finite_or_zero("amount"), principal=_finite_or_zero("principal"),
                           in_default=F.col("kind") == "default"),
                     event(F.when(due.isNotNull() & paid.isNotNull(), F.greatest(due, paid)), unpaid=-counted))
    months = (ledger(spark, data_dir).select("loan_id", F.explode(events).alias("e")).select("loan_id", "e.*")
              .where("month IS NOT NULL").groupBy("loan_id", "month")
              .agg(*[F.sum(c).alias(c) for c in ("due", "unpaid", "received", "principal")], F.max("in_default").alias("in_default")))
    order = Window.partitionBy("loan_id").orderBy("month")
    running = months.select("loan_id", "month", "due", "received", "principal", F.sum("unpaid").over(order).alias("unpaid"),
                            F.sum("principal").over(order).alias("repaid"), F.max("in_default").over(order).alias("in_default"))
    balance = F.when(is_finite("total_loan"), F.round(F.col("total_loan") - F.col("repaid"), 2))
    tape = running.join(loans(spark, data_dir, ["total_loan"]), "loan_id", "left").select(
        "loan_id", "month", "due", F.round("received", 2).alias("received"), F.round("principal", 2).alias("principal"),
        "unpaid", balance.alias("balance"), "in_default")
    return materialize(tape, f"{out}/tape")
