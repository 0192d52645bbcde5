"""Input table sets and loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import ReportConfig, Scope
from haulbook.operators import enrich, hierarchy, legacy, pivot, report
from haulbook.operators.scope import scope_charges
from haulbook.sources import schemas
from haulbook.sources.readers import DataLocation, read_tables, scan_charges

CLASSIFICATION_TABLES = (schemas.REPORT_CHARGES, *schemas.ENRICHMENT_TABLES)
REPORT_TABLES = (*CLASSIFICATION_TABLES, schemas.PROXY_COUNTRIES)
LEGACY_ITEM_TABLES = (
    schemas.LEGACY_RECORDS,
    schemas.MASTER_CODES,
    schemas.FISCAL_CALENDAR,
)
LEGACY_REPORT_TABLES = (*LEGACY_ITEM_TABLES, schemas.GROUP_MEMBERS, schemas.GROUP_DEFS)


def scoped_charges(
    spark: SparkSession, data: DataLocation, scope: Scope, *extra_columns: str
) -> DataFrame:
    """Read charges filtered to ``scope``, selecting the report columns and any ``extra_columns``."""
    return scope_charges(scan_charges(spark, data, *extra_columns), scope)


class Inputs:
    """Loads a job's input tables together and builds common intermediate DataFrames from them."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        config: ReportConfig,
        *tables: schemas.Table
    ) -> None:
        self._tables = read_tables(spark, data, *dict.fromkeys(tables))
        self._config = config

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def lookups(self) -> enrich.Lookups:
        return enrich.Lookups.from_tables(self._tables, self._config)

    def product_groups(self) -> DataFrame:
        return hierarchy.product_groups(
            self["group_members"],
            self["group_scopes"],
            self["group_defs"],
            self._config,
        )

    def delivery_items(self) -> DataFrame:
        return pivot.delivery_items(self["charges"], self._config)

    def classified_items(self) -> DataFrame:
        return enrich.classify_charges(self["charges"], self.lookups(), self._config)

    def classified_totals(self) -> DataFrame:
        """Return rows that aggregate to the same totals as the classified items under any grouping."""
        return enrich.classify_charges(
            self["charges"], self.lookups(), self._config, for_totals=True
        )

    def report_lines(self) -> DataFrame:
        return report.report_lines(
            self.classified_totals(), self["proxy_countries"], self._config
        )

    def freight_report(self) -> DataFrame:
        return report.freight_report(
            self["charges"], self.lookups(), self["proxy_countries"], self._config
        )

    def legacy_product_groups(self) -> DataFrame:
        return hierarchy.legacy_product_groups(
            self["group_members"], self["group_defs"], self._config
        )

    def legacy_items(self) -> DataFrame:
        return legacy.legacy_items(*self._legacy_tables(), self._config)

    def reported_legacy_totals(self) -> DataFrame:
        return legacy.reported_legacy_totals(*self._legacy_tables(), self._config)

    def legacy_lines(self) -> DataFrame:
        return legacy.legacy_lines(
            *self._legacy_tables(), self.legacy_product_groups(), self._config
        )

    def legacy_report(self) -> DataFrame:
        return legacy.legacy_report(self.legacy_lines())

    def _legacy_tables(self) -> list[DataFrame]:
        return [self[table.name] for table in LEGACY_ITEM_TABLES]
