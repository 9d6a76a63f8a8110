"""Check that every query with reference SQL returns the same schema and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirescope.plans import catalog
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.get_all_queries().items()
    if catalog.get_reference_sql(query)
}


def compare(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan
    assert_matches_sql(
        result_df, catalog.get_reference_sql(QUERIES_WITH_SQL[name]), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""
    items = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, data_dir, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
