from nextstop.queries import sql
from nextstop.queries.forecasts import exchange_csv_stages
from tests.support import Database, assert_same_rows

TEXT_COLUMNS = {
    "wave_actions": ["action_type"],
    "stop_distances": ["source_type", "target_type"],
    "delivery_orders": ["weather_grade", "aoi_id", "shop_id", "order_note"],
}
STAGE_QUERIES = {
    "courier": "FROM courier_days",
    "order": "FROM delivery_orders",
    "distance": "FROM stop_distances",
    "action_history": sql.load_statement("build_action_history"),
    "base_feature": sql.load_statement("build_samples"),
    "part1_feature": sql.load_statement("build_features"),
}


def test_csv_round_trip_preserves_values_except_empty_strings(spark, odd_dir):
    connection = Database(odd_dir).connection
    expected = []
    for table, columns in TEXT_COLUMNS.items():
        nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in columns)
        view_query = (
            f"SELECT * REPLACE ({nullif_exprs}) FROM '{odd_dir}/{table}.parquet'"
        )
        connection.execute(f"CREATE OR REPLACE VIEW {table} AS {view_query}")
    for stage, query in STAGE_QUERIES.items():
        relation = connection.sql(query)
        for name, dtype in zip(relation.columns, relation.types):
            value_aggs = (
                f"sum(length({name})), NULL"
                if dtype == "VARCHAR"
                else f"NULL, avg({name})"
            )
            count_aggs = f"count(*), count(*) - count({name}), count(DISTINCT {name})"
            expected.append(
                (
                    stage,
                    name,
                    *relation.aggregate(f"{count_aggs}, {value_aggs}").fetchall()[0],
                )
            )
    assert_same_rows(exchange_csv_stages(spark, odd_dir).collect(), expected)
