"""Business rules that define a valid sale."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Business rule configuration for the load.

    Attributes:
        return_prefix: Case-sensitive invoice ID prefix that identifies a return.
        iqr_multiplier: Values above ``Q3 + iqr_multiplier * (Q3 - Q1)`` are outliers.
        unknown_description: Default value for a missing product description.
        internal_codes: Stock codes for postage, discounts, fees and other non-product entries.
        margin: Assumed gross margin, as a fraction. The sales data does not include costs.
        timestamp_format: Spark datetime pattern for invoice timestamps not formatted as ``yyyy-MM-dd HH:mm:ss``.
    """

    return_prefix: str = "C"
    iqr_multiplier: float = 3.0
    unknown_description: str = "UNKNOWN"
    internal_codes: tuple[str, ...] = (
        "POST",
        "D",
        "M",
        "BANK CHARGES",
        "PADS",
        "DOT",
        "CRUK",
    )
    margin: float = 0.40
    timestamp_format: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.margin <= 1:
            raise ValueError(f"margin must lie between 0 and 1, not {self.margin}")
        if not self.iqr_multiplier >= 0:
            raise ValueError(
                f"iqr_multiplier must not be negative, but is {self.iqr_multiplier}"
            )


DEFAULT_RULES = Rules()
