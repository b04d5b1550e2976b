"""Compare every query expressible in SQL with its reference SQL, on both typical and edge-case data."""

import importlib
import inspect
import pkgutil

import pytest

from lotloom import plans
from lotloom.plans.closing import sql as closing_sql
from lotloom.plans.confirmations import sql as confirmations_sql
from lotloom.plans.production import sql as production_sql
from tests.comparing import assert_matches_sql, running_ahead

# Reference SQL that is not named after its query. Batch IDs omitted here are covered by other tests.
SQL_WITHOUT_IDS = {
    "close_orders": closing_sql.DAILY_CLOSINGS_WITHOUT_IDS,
    "close_orders_month_to_date": closing_sql.MONTH_CLOSINGS_WITHOUT_IDS,
    "close_orders_once": closing_sql.REMAINING_CLOSINGS_WITHOUT_IDS,
    "close_orders_catch_up": closing_sql.CATCH_UP_CLOSINGS_WITHOUT_IDS,
    "close_orders_listed": closing_sql.LISTED_CLOSINGS_WITHOUT_IDS,
    "post_confirmations": confirmations_sql.POSTED_HEADERS_WITHOUT_IDS,
    "repost_confirmations": confirmations_sql.REPOSTED_HEADERS_WITHOUT_IDS,
}
OTHER_SQL = {"frequent_components_approx": production_sql.FREQUENT_COMPONENTS}

# These are tested against plain Python, by round trip or on held-out rows instead.
QUERIES_WITHOUT_SQL = {
    "earned_standard_time",
    "evaluate_formulas",
    "import_source_tables",
    "load_interface_tables",
    "lot_reject_model",
    "order_day_batch_ids",
    "posting_rejection_risk",
    "render_requests",
    "rolling_activity_approx",
    "sensor_profile_clusters",
    "sensor_quantiles_approx",
    "standard_time_exclusions",
    "standard_times",
}


def _discover_queries():
    members = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if isinstance(member, str) or (
                inspect.isfunction(member) and _is_query(member)
            ):
                members[name] = member
    queries = {name: member for name, member in members.items() if callable(member)}
    sql_by_query = {
        name: members.get(f"{name.upper()}_SQL") or members.get(name.upper())
        for name in queries
    }
    return (
        queries,
        {name: sql for name, sql in sql_by_query.items() if sql}
        | SQL_WITHOUT_IDS
        | OTHER_SQL,
    )


def _is_query(function):
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    other_params_optional = all(
        p.default is not p.empty for p in list(signature.parameters.values())[2:]
    )
    returns_dataframe = "DataFrame" in str(signature.return_annotation)
    return (
        has_query_params
        and other_params_optional
        and returns_dataframe
        and not function.__name__.startswith("_")
    )


QUERIES, SQL = _discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, medium_dir, rough_dir):
    def compare(name, tables):
        session, data_dir = (
            (spark, medium_dir) if tables == "ordinary" else (strained_spark, rough_dir)
        )
        result_df = QUERIES[name](session, data_dir)
        assert_matches_sql(
            result_df.drop("batch_id") if name in SQL_WITHOUT_IDS else result_df,
            SQL[name],
            data_dir,
        )

    with running_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["ordinary", "rough"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(QUERIES) - set(SQL) == QUERIES_WITHOUT_SQL
