"""What became of each loan: time to default, spells of arrears, terms over time and yearly return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import is_calendar_date, is_finite
from creditlens.functions.returns import yearly_return
from creditlens.operators.survival import survival_curve
from creditlens.operators.versions import join_in_force
from creditlens.plans.changes import LOAN_HISTORY_SQL, loan_history
from creditlens.plans.common import CURRENT_LOANS_SQL, loans
from creditlens.plans.servicing import arrears_months
from creditlens.sources.tables import read_payments

#: Month up to which the ledger is kept; loans with an instalment due in it or later still run.
LAST_MONTH = date(2021, 12, 1)
DAY_MICROS = 86_400_000_000

_ENTRIES_SQL = "p AS (SELECT DISTINCT ON (payment_id) * FROM loan_payments)"

TIME_TO_DEFAULT_BY_GRADE_SQL = f"""WITH {CURRENT_LOANS_SQL},
l AS (SELECT loan_id, min(due_on) FILTER (WHERE kind = 'instalment') AS first_due,
        max(due_on) FILTER (WHERE kind = 'instalment') AS last_due,
        min(paid_on) FILTER (WHERE kind = 'default') AS default_day FROM loan_payments GROUP BY loan_id),
d AS (SELECT class, default_day IS NOT NULL AS event,
        greatest(1, 1 + datediff('month', first_due, coalesce(default_day, last_due))) AS duration
      FROM l JOIN current_loans USING (loan_id) WHERE first_due IS NOT NULL),
m AS (SELECT class, unnest(range(1, max(duration) + 1)) AS month FROM d GROUP BY class),
r AS (SELECT m.class, month, count(*) FILTER (WHERE duration >= month) AS at_risk,
        count(*) FILTER (WHERE duration = month AND event) AS defaults
      FROM m JOIN d ON m.class IS NOT DISTINCT FROM d.class GROUP BY m.class, month)
SELECT class, CAST(month AS INTEGER) AS month, at_risk, defaults,
  product(1 - defaults / at_risk) OVER (PARTITION BY class ORDER BY month) AS survival FROM r"""


def time_to_default_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans per grade that have not defaulted after each month on the books.

    Month 1 is that of a loan's first instalment.  A loan is watched until the month of its
    default or of its last instalment, so a loan that still runs counts as long as it is
    known not to have defaulted.  Repeated ledger entries don't matter, as only the first
    and last days of each loan are used.
    """
    instalment = F.when(F.col("kind") == "instalment", F.col("due_on"))
    spans = read_payments(spark, data_dir).groupBy("loan_id").agg(
        F.min(instalment).alias("first_due"), F.max(instalment).alias("last_due"),
        F.min(F.when(F.col("kind") == "default", F.col("paid_on"))).alias("default_day"))
    watched_to = F.coalesce("default_day", "last_due")
    months = F.months_between(F.trunc(watched_to, "month"), F.trunc("first_due", "month")).cast("int") + 1
    lives = (spans.where("first_due IS NOT NULL").join(loans(spark, data_dir, ["class"]), "loan_id")
             .select("class", F.greatest(F.lit(1), months).alias("duration"),
                     F.col("default_day").isNotNull().alias("event")))
    return survival_curve(lives, ["class"]).withColumnRenamed("events", "defaults")


INSTALMENT_TERMS_SQL = f"""WITH h AS ({LOAN_HISTORY_SQL}), {_ENTRIES_SQL}
SELECT payment_id, p.loan_id, due_on, amount, version, interest, monthly_payment, year_of_loan
FROM p LEFT JOIN h ON p.loan_id = h.loan_id
  AND (valid_from IS NULL OR valid_from <= CAST(due_on AS TIMESTAMP))
  AND (valid_to IS NULL OR valid_to > CAST(due_on AS TIMESTAMP))
WHERE kind = 'instalment' AND due_on IS NOT NULL"""


def instalment_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loan terms in force when each instalment fell due, to check payments against them.

    The moment is 00:00 UTC of the day it was due.  Instalments of unknown loans, and of loans that
    were not yet there or already deleted, have NULL terms.  With ``out_dir`` the loan
    history is written there.
    """
    due = (read_payments(spark, data_dir).where("kind = 'instalment' AND due_on IS NOT NULL")
           .select("payment_id", "loan_id", "due_on", "amount").dropDuplicates(["payment_id"])
           .withColumn("moment", F.unix_date("due_on") * F.lit(DAY_MICROS)))
    history = loan_history(spark, data_dir, out_dir).withColumns(
        {c: F.unix_micros(c) for c in ("valid_from", "valid_to")})
    terms = ["version", "interest", "monthly_payment", "year_of_loan"]
    return join_in_force(due, history, "loan_id", "moment", terms).drop("moment")


def loan_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return that each finished loan really earned.

    Finished loans are those in default and those without instalments due since ``LAST_MONTH``.
    The return is the yearly rate at which all payments, discounted to the day of issue, are
    worth the principal.  It is NULL for loans without a sound principal, issue date or
    payment, and for those with a payment on or before the day of issue.

    Payments are summed by day first, so a loan's list holds a number for each day at most.
    """
    paid = F.when(F.col("paid_on").isNotNull() & is_finite("amount") & (F.col("amount") > 0), F.col("amount"))
    daily = (read_payments(spark, data_dir).dropDuplicates(["payment_id"])
             .groupBy("loan_id", F.unix_date("paid_on").alias("day")).agg(
                 F.sum(paid).alias("amount"), F.max(F.col("kind") == "default").alias("defaulted"),
                 F.max((F.col("kind") == "instalment") & (F.col("due_on") >= F.lit(LAST_MONTH))).alias("running")))
    day = F.when(F.col("amount").isNotNull(), F.col("day"))
    per_loan = daily.groupBy("loan_id").agg(
        F.collect_list(F.when(F.col("amount").isNotNull(), F.struct("day", "amount"))).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("received"), F.min(day).alias("first"), F.max(day).alias("last"),
        (F.sum(F.col("amount") * F.col("day")) / F.sum("amount")).alias("centre"),
        F.max("defaulted").alias("defaulted"), F.max("running").alias("running"))
    finished = per_loan.where(F.col("defaulted") | ~F.coalesce("running", F.lit(False)))
    granted = loans(spark, data_dir, ["class", "total_loan", "issue_date"]).select(
        "loan_id", "class", "total_loan",
        F.when(is_calendar_date("issue_date"), F.unix_date(F.try_to_date("issue_date", "yyyy-MM-dd"))).alias("issued"))
    sound = is_finite("total_loan") & (F.col("total_loan") > 0) & (F.col("first") > F.col("issued"))
    rate = yearly_return(*[F.col(c) for c in ("total_loan", "issued", "payments", "first", "last", "received", "centre")])
    return granted.join(finished, "loan_id").select("loan_id", "class", "received", F.when(sound, rate).alias("yearly_return"))


ARREARS_SPELLS_SQL = f"""WITH {_ENTRIES_SQL},
i AS (SELECT loan_id, due_on, paid_on FROM p WHERE kind = 'instalment' AND due_on IS NOT NULL),
d AS (SELECT loan_id, min(paid_on) AS default_day FROM p WHERE kind = 'default' GROUP BY loan_id),
m AS (SELECT DISTINCT loan_id, CAST(date_trunc('month', due_on) AS DATE) AS month FROM i),
a AS (SELECT m.loan_id, month, count(*) FILTER (WHERE due_on <= last_day(month)
        AND (paid_on IS NULL OR paid_on > last_day(month))) AS unpaid FROM m JOIN i USING (loan_id) GROUP BY ALL),
s AS (SELECT a.*, default_day, coalesce(default_day <= last_day(month), false) AS in_default,
        row_number() OVER (PARTITION BY a.loan_id ORDER BY month) AS place FROM a LEFT JOIN d USING (loan_id)),
b AS (SELECT *, place - row_number() OVER (PARTITION BY loan_id ORDER BY month) AS spell
      FROM s WHERE unpaid > 0 AND NOT in_default),
g AS (SELECT loan_id, spell, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
        max(unpaid) AS most_unpaid, max(place) AS last_place FROM b GROUP BY loan_id, spell),
f AS (SELECT loan_id, bool_and(paid_on IS NOT NULL) AS all_paid FROM i GROUP BY loan_id)
SELECT g.loan_id, first_month, last_month, months, most_unpaid,
  CASE WHEN s.unpaid = 0 AND NOT s.in_default THEN 'cured' WHEN d.default_day IS NOT NULL THEN 'default'
       WHEN all_paid THEN 'cured' ELSE 'open' END AS outcome
FROM g LEFT JOIN s ON g.loan_id = s.loan_id AND s.place = last_place + 1
LEFT JOIN d ON g.loan_id = d.loan_id JOIN f ON g.loan_id = f.loan_id"""


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period in which a loan was behind with its instalments: start, length, depth and end.

    A spell joins successive months of a loan with unpaid instalments.  It is 'cured' when
    nothing is unpaid in the loan's next month or, for its last month, when everything has
    been paid since; otherwise it led to 'default' or is still 'open'.
    """
    order = Window.partitionBy("loan_id").orderBy("month")
    behind = F.col("state").isin("1", "2", "3+")
    # Months that are not behind are counted; those between two of them have one number.
    months = arrears_months(spark, data_dir).select(
        "*", behind.alias("behind"), F.lead("state").over(order).alias("next_state"),
        F.count_if(~behind).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("spell"))
    spells = months.where("behind").groupBy("loan_id", "spell").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"),
        F.max("unpaid").alias("most_unpaid"), F.max_by("next_state", "month").alias("next_state"))
    # An entry that is never paid stays so in all its copies.
    ends = read_payments(spark, data_dir).groupBy("loan_id").agg(
        F.count_if((F.col("kind") == "default") & F.col("paid_on").isNotNull()).alias("defaults"),
        F.count_if((F.col("kind") == "instalment") & F.col("due_on").isNotNull() & F.col("paid_on").isNull()).alias("never_paid"))
    outcome = (F.when(F.col("next_state") == "0", "cured").when(F.col("defaults") > 0, "default")
               .when(F.col("never_paid") == 0, "cured").otherwise("open"))
    return spells.join(ends, "loan_id").select("loan_id", "first_month", "last_month", "months", "most_unpaid",
                                               outcome.alias("outcome"))
