"""Standard business questions about churn, computed individually or together in a single pass over the store."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import customer, numbers
from holdfast.functions.columns import named, stack_rows, sums
from holdfast.operators.store import Store
from holdfast.schema import KEY
from holdfast.session import checkpoint, small_frame

INTEGER_KEYS = ("senior_citizen", "num_addon_services")
GROUP_COLUMNS = ("group_1", "group_2")


@dataclass(frozen=True)
class Question:
    """An aggregation of `measures` by `keys`, over customers in ``churn_status`` and all `tables` who match `where`."""

    name: str
    tables: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    measures: tuple[str, ...] = ("total_customers", "churn_rate_pct")
    where: str = "true"
    riskiest_first: bool = False
    min_customers: int = 0
    top: int | None = None

    @property
    def number(self) -> int:
        return QUESTIONS.index(self) + 1


QUESTIONS = (
    Question("overall_churn_rate", measures=("churn_rate_pct",)),
    Question("churn_by_contract", ("accounts",), ("contract",), riskiest_first=True),
    Question(
        "churn_by_internet_service",
        ("services",),
        ("internet_service",),
        riskiest_first=True,
    ),
    Question("tenure_by_churn", ("customers",), ("churn",), ("avg_tenure_months",)),
    Question(
        "monthly_charges_by_churn", ("accounts",), ("churn",), ("avg_monthly_charges",)
    ),
    Question(
        "top_churn_segments",
        ("accounts",),
        ("contract", "payment_method"),
        riskiest_first=True,
        min_customers=30,
        top=5,
    ),
    Question(
        "monthly_revenue_at_risk",
        ("accounts",),
        measures=("monthly_revenue_at_risk",),
        where="churn = 'Yes'",
    ),
    Question(
        "new_unsupported_churn",
        ("customers", "services"),
        measures=("segment_size", "churn_rate_pct"),
        where="tenure < 6 AND tech_support = 'No'",
    ),
    Question("churn_by_addon_count", ("services",), ("num_addon_services",)),
    Question("churn_by_paperless_billing", ("accounts",), ("paperless_billing",)),
    Question("churn_by_tech_support", ("services",), ("tech_support",)),
    Question("churn_by_senior_status", ("customers",), ("senior_citizen",)),
    Question(
        "churn_by_payment_method",
        ("accounts",),
        ("payment_method",),
        riskiest_first=True,
    ),
)


def find_question(name: str) -> Question:
    """Look up a question by name."""
    for question in QUESTIONS:
        if question.name == name:
            return question
    raise ValueError(
        f"Unknown question '{name}'. Choose from: {', '.join(q.name for q in QUESTIONS)}."
    )


def _base_aggregates(tables: Sequence[str]) -> dict[str, Column]:
    """Return the additive aggregates that all measures derive from. They can be rolled up to any grouping."""
    aggregates = {"customers": F.count("*"), "churned": F.count_if(customer.churned())}
    if "customers" in tables:
        aggregates |= {"tenure_sum": F.sum("tenure"), "tenure_count": F.count("tenure")}
    if "accounts" in tables:
        charges = F.col("monthly_charges")
        aggregates |= {
            "charges_exact": F.sum(numbers.exact_amount(charges)),
            "charges_oversize": F.sum(numbers.oversize_amount(charges)),
            "charges_count": F.count(charges),
        }
    return aggregates


def _total_charges() -> Column:
    return numbers.combine_totals(F.col("charges_exact"), F.col("charges_oversize"))


def _mean_charges() -> Column:
    mean = numbers.safe_divide(_total_charges(), F.col("charges_count"))
    # Add an epsilon so a mean that floating-point error leaves just short of a half cent still rounds away from zero.
    return F.round(mean + F.signum(mean) * 1e-9, 2)


MEASURES = {
    "total_customers": lambda: F.col("customers"),
    "segment_size": lambda: F.col("customers"),
    "churn_rate_pct": lambda: numbers.rounded_percent(
        F.col("churned"), F.col("customers")
    ),
    "avg_tenure_months": lambda: numbers.rounded_ratio(
        F.col("tenure_sum"), F.col("tenure_count"), 1
    ),
    "avg_monthly_charges": _mean_charges,
    "monthly_revenue_at_risk": lambda: F.when(
        F.col("charges_count") > 0, F.round(_total_charges(), 2)
    ),
}


def _join_store_tables(store: Store, tables: Sequence[str], how: str) -> DataFrame:
    dfs = [store["churn_status"]]
    for table in tables:
        derived_columns = (
            {"num_addon_services": customer.add_on_count()}
            if table == "services"
            else {}
        )
        dfs.append(
            store[table].withColumns({f"in_{table}": F.lit(True), **derived_columns})
        )
    return reduce(lambda left, right: left.join(right, KEY, how), store.for_join(*dfs))


def _apply_ordering(df: DataFrame, question: Question) -> DataFrame:
    sort_columns = (
        [F.desc("churn_rate_pct"), *question.keys]
        if question.riskiest_first
        else question.keys
    )
    return df.orderBy(*sort_columns) if sort_columns else df


def _compute_measures(aggregated_df: DataFrame, question: Question) -> DataFrame:
    measures = {name: MEASURES[name]() for name in question.measures}
    result_df = aggregated_df.where(
        F.col("customers") >= question.min_customers
    ).select(*question.keys, *named(measures))
    return (
        _apply_ordering(result_df, question).limit(question.top)
        if question.top
        else result_df
    )


def answer_question(store: Store, question: Question) -> DataFrame:
    """Answer one question, reading only the tables and columns that it needs."""
    facts_df = _join_store_tables(store, question.tables, "inner").where(question.where)
    aggregated_df = facts_df.groupBy(*question.keys).agg(
        *named(_base_aggregates(question.tables))
    )
    return _apply_ordering(_compute_measures(aggregated_df, question), question)


def _group_keys_as_strings(question: Question) -> dict[str, Column]:
    keys = zip_longest(GROUP_COLUMNS, map(F.col, question.keys), fillvalue=F.lit(None))
    return {name: key.cast("string") for name, key in keys}


def _build_question_filter(question: Question) -> Column:
    conditions = [
        F.expr(question.where),
        *(F.col(f"in_{table}") for table in question.tables),
    ]
    return reduce(operator.and_, conditions).eqNullSafe(True)


def _compute_shared_aggregates(
    store: Store, questions: Sequence[Question]
) -> DataFrame:
    """Aggregate by question and group. Customers are pre-aggregated once, so only aggregated rows are exploded."""
    tables = sorted({table for question in questions for table in question.tables})
    keys = sorted({key for question in questions for key in question.keys})
    aggregates = _base_aggregates(tables)
    filter_flags = {f"asks_{q.number}": _build_question_filter(q) for q in questions}
    groups = [
        (q.number, *_group_keys_as_strings(q).values(), F.col(f"asks_{q.number}"))
        for q in questions
    ]
    grouped_df = (
        _join_store_tables(store, tables, "left")
        .groupBy(*keys, *named(filter_flags))
        .agg(*named(aggregates))
        .select(
            stack_rows(["question", *GROUP_COLUMNS, "in_scope"], groups), *aggregates
        )
        .where("in_scope")
    )
    # A question without grouping keys must return one row even when no customer matches its filter.
    default_rows = [(question.number, 0) for question in questions if not question.keys]
    defaults_df = small_frame(
        grouped_df.sparkSession, default_rows, "question int, customers bigint"
    )
    return (
        grouped_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("question", *GROUP_COLUMNS)
        .agg(*sums(*aggregates))
    )


class Answers:
    """Answers to multiple questions, computed from one shared join of the store tables."""

    def __init__(self, store: Store, questions: Sequence[Question] = QUESTIONS):
        aggregated_df = checkpoint(_compute_shared_aggregates(store, questions))
        self._answers = {}
        for question in questions:
            keys = {
                key: F.col(column).cast("int" if key in INTEGER_KEYS else "string")
                for column, key in zip(GROUP_COLUMNS, question.keys)
            }
            question_df = aggregated_df.where(
                F.col("question") == question.number
            ).withColumns(keys)
            self._answers[question] = _compute_measures(question_df, question)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the answers keyed by question name, each with its own schema and sort order."""
        return {
            question.name: _apply_ordering(df, question)
            for question, df in self._answers.items()
        }

    def long_form(self) -> DataFrame:
        """Return all answers in long format, with one row per question, group and measure."""
        long_dfs = []
        for question, df in self._answers.items():
            unpivoted = stack_rows(
                ["measure", "amount"],
                ((name, F.col(name).cast("double")) for name in question.measures),
            )
            long_dfs.append(
                df.select(
                    F.lit(question.number).alias("question"),
                    *named(_group_keys_as_strings(question)),
                    unpivoted,
                )
            )
        return reduce(DataFrame.union, long_dfs)
