"""Publisher site configuration used for link handling."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Site:
    """URL settings for pages, charts and the admin tool, plus the publisher's database name and data namespace.

    Each field can be overridden with the session setting ``spark.pressmark.site.<field>``.
    """

    host: str = "example.org"
    chart_prefix: str = "grapher/"
    admin_url: str = "https://admin.example.org/admin"
    database: str = "site"
    own_namespace: str = "inhouse"

    @classmethod
    def from_session(cls, spark: SparkSession) -> Site:
        return cls(
            *(
                spark.conf.get(f"spark.pressmark.site.{field.name}", field.default)
                for field in fields(cls)
            )
        )
