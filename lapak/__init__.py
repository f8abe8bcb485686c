"""lapak: marketplace analytics on Spark.

Batch and streaming jobs for an on-demand home-services marketplace:
provider discovery (radius, category and keyword search), order analytics,
nested provider and order documents, replay of the request log onto the
marketplace tables, push-notification outboxes and session reports.

Every job is a plain DataFrame -> DataFrame function; nothing is collected
to the driver except small scalars such as a table's largest id.
"""

__all__ = ["schemas"]
