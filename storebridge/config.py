"""Run settings shared by the operators.

One frozen value object carries every constant a job needs, so a job is a
pure function of its input tables and its config.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class SyncConfig:
    """Settings of one sync or intake run.

    store          ERP store whose stock the shop shows and that books web orders.
    vat_rate       VAT percentage used to split gross order totals.
    zone           Time zone the shop writes order times in.
    shipping_sku   ERP SKU that shipping charge lines are booked under.
    secret         Webhook signing secret; required by order intake.
    usuario        ERP user recorded on web quotations.
    batch_size     SKUs per full-sync request (10 to 100).
    compact_limit  Events taken by one incremental sync cycle; None takes every pending group.
    safe           Use the loss-free variants of compaction, purge and creates.
    """

    store: str = "01"
    vat_rate: Decimal = Decimal("18")
    zone: str = "America/Lima"
    shipping_sku: str = "0"
    secret: str | None = None
    usuario: str = "WEB"
    customer: str = "10001"
    currency: str = "S"
    payment_code: str = "01"
    terms_code: str = "00"
    invoice_name: str = "CClientes Varios Venta Online"
    invoice_number: str = "0"
    batch_size: int = 50
    compact_limit: int | None = 100
    safe: bool = False

    def __post_init__(self) -> None:
        if not 10 <= self.batch_size <= 100:
            raise ValueError(f"batch_size must be between 10 and 100, got {self.batch_size}")
        if self.compact_limit is not None and self.compact_limit < 1:
            raise ValueError("compact_limit must be positive or None (no limit)")

    def with_(self, **changes) -> "SyncConfig":
        return replace(self, **changes)
