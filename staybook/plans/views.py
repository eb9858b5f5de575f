"""Publishing the stored tables and the invoice view by name, for SQL reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staybook.plans.reports import customer_invoice
from staybook.sources.catalog import PUBLISHED
from staybook.sources.tables import register_views

INVOICE_VIEW = "invoice_head_total"


def publish(db: Mapping[str, DataFrame], customer_id: int = 1) -> list[str]:
    """Publish the stored tables under their own names and one guest's invoice
    as `invoice_head_total`; returns the names."""
    views = {name: db[name] for name in PUBLISHED} | {INVOICE_VIEW: customer_invoice(db, customer_id)}
    register_views(views)
    return list(views)


def published_rows(spark: SparkSession, names: list[str]) -> DataFrame:
    """`view_name, row_count` of published names, read through SQL."""
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in names))


PUBLISH_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in PUBLISHED) + f"""
UNION ALL SELECT '{INVOICE_VIEW}', COUNT(*)
FROM payments p JOIN customers c ON c.customer_id = p.customer_id
JOIN reservations r ON r.customer_id = c.customer_id JOIN services s ON s.service_id = r.service_id
JOIN reservation_items i ON i.reservation_item_id = r.reservation_item_id JOIN rooms o ON o.room_id = r.room_id
WHERE c.customer_id = 1
"""
