"""Writers for the star tables: catalog tables, headerless CSV for bulk loaders, JDBC."""

from lodgestar.sinks.warehouse import (bulk_load, csv_export, empty_like, jdbc_replace,
                                       publish_star_schema, quote_ident, read_csv_export,
                                       replace_table)

__all__ = ["bulk_load", "csv_export", "empty_like", "jdbc_replace", "publish_star_schema",
           "quote_ident", "read_csv_export", "replace_table"]
