"""Defaults, status texts and cancellation fields used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes: 0 awaiting confirmation, 1 accepted, 2 on the way,
# 3 arrived, 4 work started, 5 work finished, 6 complete, 7 cancelled or rejected.
STATUS_ARRIVED = 3
STATUS_COMPLETE = 6
STATUS_CANCELLED = 7

# Push texts sent to customers for each order status (Indonesian, as the
# marketplace app shows them); any other code gets an empty text.
CUSTOMER_STATUS_TEXT = {
    0: "Pesanan menunggu konfirmasi.",
    1: "Pesanan anda telah diterima. Penyedia jasa akan segera menuju lokasi Anda.",
    2: "Penyedia jasa sedang menuju lokasi Anda.",
    3: "Penyedia jasa telah tiba dilokasi Anda.",
    4: "Pekerjaan dimulai.",
    5: "Pekerjaan selesai.",
    6: (
        "Pesanan telah selesai. Terima kasih telah menggunakan jasa Kami. Semoga pelayanan kami "
        "memuaskan Anda. Jika Anda berkenan, mohon berikan penilaian Anda ketika menggunakan layanan Kami."
    ),
    7: "Pesanan ditolak.",
}

# Push texts sent to providers: a cancelled order, or a new one.
PROVIDER_CANCELLED_TEXT = "Pesanan dibatalkan."
PROVIDER_NEW_ORDER_TEXT = "Anda mendapatkan pesanan baru."


def zero_default(c: Column) -> Column:
    """NULL becomes 0 (the database's ``CASE WHEN x <> 0 THEN x ELSE 0``)."""
    return F.coalesce(c, F.lit(0))


def text_default(c: Column, default: str = "") -> Column:
    """NULL becomes ``default``."""
    return F.coalesce(c, F.lit(default))


def blank_default(c: Column) -> Column:
    """NULL or empty becomes ''."""
    return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(c)


def status_message(status: Column) -> Column:
    """Customer push text for a status code, '' for unknown codes."""
    pairs = []
    for code, text in CUSTOMER_STATUS_TEXT.items():
        pairs += [F.lit(code).cast("bigint"), F.lit(text)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), status.cast("bigint")), F.lit(""))


def provider_message(status: Column) -> Column:
    return F.when(status == STATUS_CANCELLED, F.lit(PROVIDER_CANCELLED_TEXT)).otherwise(
        F.lit(PROVIDER_NEW_ORDER_TEXT)
    )


def cancel_fields(status: Column, canceled_by: Column, message: Column) -> tuple[Column, Column, Column]:
    """(is_canceled, canceled_by, message) of an event given its joined cancel.

    Only an event whose own status is 7 shows the cancel; a missing cancel
    row or a NULL message gives 0 and ''.
    """
    is7 = F.coalesce(status == STATUS_CANCELLED, F.lit(False))
    return (
        is7,
        F.when(is7, F.coalesce(canceled_by.cast("int"), F.lit(0))).otherwise(F.lit(0)),
        F.when(is7, F.coalesce(message, F.lit(""))).otherwise(F.lit("")),
    )


def epoch_offset(now: Column, hours: int) -> Column:
    """Unix seconds ``hours`` after ``now`` (itself Unix seconds)."""
    return now.cast("bigint") + F.lit(hours * 3600)


def payload(order_id: Column, message: Column) -> Column:
    """Push payload: exactly the keys ``message`` and ``order_id``."""
    return F.create_map(F.lit("message"), message, F.lit("order_id"), order_id.cast("string"))
