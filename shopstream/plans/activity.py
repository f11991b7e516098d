"""Jobs over parsed views, orders and the map files: aggregates and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import orders as O
from shopstream.operators import quality as QY
from shopstream.operators import reports as R
from shopstream.operators import restatement as RS
from shopstream.operators import views as V
from shopstream.sources import category_map as M
from shopstream.session import scratch_dir, shared_dir
from shopstream.sources.reports import write_report_csv
from shopstream.sources.tables import read_table


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_views")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def _map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.current_category_map(read_table(spark, tables_dir, "map_lines"))


def distinct_view_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated views by the same user of the same product, collapsed."""
    return V.distinct_view_pairs(_views(spark, tables_dir))


def viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct viewers of every product."""
    return V.viewers_per_product(_views(spark, tables_dir))


def approx_viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers of every product."""
    return V.approx_viewers_per_product(_views(spark, tables_dir))


def buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers of every product."""
    return O.buyers_per_product(_orders(spark, tables_dir))


def order_lines_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders flattened to one row per line item."""
    return O.order_lines(_orders(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units bought per product."""
    return O.product_totals(_orders(spark, tables_dir))


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item each user bought, sorted, duplicates kept."""
    return O.user_baskets(_orders(spark, tables_dir))


def merged_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's basket with units summed per product."""
    return O.merged_baskets(_orders(spark, tables_dir))


def basket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct products and units per user."""
    return O.basket_sizes(_orders(spark, tables_dir))


def basket_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged baskets published as JSON and read back as parallel text arrays."""
    baskets = O.merged_baskets(_orders(spark, tables_dir))
    return O.basket_arrays(O.basket_payloads(baskets))


def item_fields_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item payloads (order lines and bare totals) parsed into text fields."""
    return O.item_fields(O.item_payloads(_orders(spark, tables_dir)))


def current_category_map(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The current product-to-category map from all map files.

    Applying the files in landing order, each upserting the products it
    lists, equals keeping per product the entry of the latest file (see
    ``sources.category_map``). Bad lines are set aside with their file and
    line number in ``quarantine_path`` (by default a new folder under the
    shared folder).
    """
    map_lines = read_table(spark, tables_dir, "map_lines")
    M.map_line_quarantine(map_lines).write.mode("overwrite").parquet(
        quarantine_path or scratch_dir(spark, "map-line-quarantine")
    )
    return M.current_category_map(map_lines)


def map_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map lines that cannot give a product and a category."""
    return M.map_line_quarantine(read_table(spark, tables_dir, "map_lines"))


def category_map_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map file, the products it moved or mapped first."""
    return M.category_map_history(read_table(spark, tables_dir, "map_lines"))


def category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per category of the current map."""
    return M.category_sizes(_map(spark, tables_dir))


def _published(spark: SparkSession, report: DataFrame, out_path: str | None, name: str) -> DataFrame:
    """Write a report as one headerless CSV file and return its rows.

    The report is computed once and checkpointed. The file is not read back:
    CSV does not tell an empty id from a null one.
    """
    path = out_path or scratch_dir(spark, name)
    shared_dir(spark)
    rows = report.checkpoint()
    write_report_csv(rows, path)
    return rows


def top_viewed_report(
    spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N, out_path: str | None = None
) -> DataFrame:
    """The n most viewed products with their category, written as one CSV file."""
    report = R.top_viewed_report(_views(spark, tables_dir), _map(spark, tables_dir), n)
    return _published(spark, report, out_path, "top-viewed-report")


def top_bought_report(
    spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N, out_path: str | None = None
) -> DataFrame:
    """The n best-selling products with their category, ranked numerically,
    written as one CSV file."""
    report = R.top_bought_report(_orders(spark, tables_dir), _map(spark, tables_dir), n)
    return _published(spark, report, out_path, "top-bought-report")


def top_bought_text_order(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N) -> DataFrame:
    """The n best-selling products ranked by the decimal text of their totals."""
    return R.top_bought_report(_orders(spark, tables_dir), _map(spark, tables_dir), n, order="text")


def product_conversion_report(
    spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N, out_path: str | None = None
) -> DataFrame:
    """Units per distinct viewer of the n best sellers that were viewed,
    written as one CSV file."""
    report = R.product_conversion_report(_views(spark, tables_dir), _orders(spark, tables_dir), n)
    report = report.select("productid", "view_count", "order_count", "conversion_rate")
    return _published(spark, report, out_path, "product-conversion-report")


def product_conversion_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per distinct viewer of every viewed and bought product."""
    return R.product_conversion_all(_views(spark, tables_dir), _orders(spark, tables_dir))


def top_viewed_per_category(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N) -> DataFrame:
    """The n most viewed products of each category."""
    return R.top_viewed_per_category(_views(spark, tables_dir), _map(spark, tables_dir), n)


def top_bought_per_category(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N) -> DataFrame:
    """The n products of each category with most distinct buyers."""
    return R.top_bought_per_category(_orders(spark, tables_dir), _map(spark, tables_dir), n)


def category_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: summed viewers, summed units and their ratio."""
    return R.category_conversion_report(_views(spark, tables_dir), _orders(spark, tables_dir), _map(spark, tables_dir))


def top_categories_by_buyers(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N) -> DataFrame:
    """The n categories with most distinct buyers."""
    return R.top_categories_by_buyers(_orders(spark, tables_dir), _map(spark, tables_dir), n)


def top_categories_by_viewers(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N) -> DataFrame:
    """The n categories with most distinct viewers."""
    return R.top_categories_by_viewers(_views(spark, tables_dir), _map(spark, tables_dir), n)


def approx_category_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per category."""
    return R.approx_category_viewers(_views(spark, tables_dir), _map(spark, tables_dir))


def product_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All known products with category, viewers, buyers, units and conversion."""
    return R.product_scorecard(_views(spark, tables_dir), _orders(spark, tables_dir), _map(spark, tables_dir))


def unmapped_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products without a category and the activity they carry."""
    return R.unmapped_products(_views(spark, tables_dir), _orders(spark, tables_dir), _map(spark, tables_dir))


def late_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View and order files that landed more than an hour after their stamp."""
    return QY.late_drop_files(_views(spark, tables_dir), _orders(spark, tables_dir))


def resent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids that arrived in more than one drop file."""
    return QY.resent_events(_views(spark, tables_dir), _orders(spark, tables_dir))


def view_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct viewers per product and client source."""
    return QY.view_source_mix(_views(spark, tables_dir))


def viewer_buyer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: viewers, buyers and users who did both."""
    return R.viewer_buyer_overlap(_views(spark, tables_dir), _orders(spark, tables_dir))


def daily_category_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and category: views, viewers, units and buyers."""
    return R.daily_category_activity(_views(spark, tables_dir), _orders(spark, tables_dir), _map(spark, tables_dir))


def basket_units_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and distinct buyers of every category."""
    return R.basket_units_by_category(_orders(spark, tables_dir), _map(spark, tables_dir))


def map_move_impact(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_N) -> DataFrame:
    """Per map file, the rows of the top viewed and top bought reports that it changed."""
    return RS.map_move_impact(
        _views(spark, tables_dir), _orders(spark, tables_dir), read_table(spark, tables_dir, "map_lines"), n
    )


def restated_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per category at the time of sale and category of today."""
    return RS.restated_category_sales(_orders(spark, tables_dir), read_table(spark, tables_dir, "map_lines"))
