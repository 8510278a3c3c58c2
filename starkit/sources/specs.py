"""Declarative description of the nine game extracts.

A spec says which columns are whole numbers, money or declared timestamps,
which header aliases name the canonical code column, and which columns the
warehouse cannot do without.  Date columns are found by name (see
``DATE_NAME_KEYWORDS``), so a new date column is typed without a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# A column whose normalised name contains one of these is typed as a timestamp;
# names containing 'expiry' use the month/year expiry rule.
DATE_NAME_KEYWORDS = ("date", "datetime", "time", "expiry")


@dataclass(frozen=True)
class SourceSpec:
    name: str
    columns: tuple[str, ...]
    integers: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    canonical: str | None = None
    aliases: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=())


SOURCE_SPECS: dict[str, SourceSpec] = {
    spec.name: spec
    for spec in (
        SourceSpec(
            name="game_user",
            columns=("user_id", "ip_address", "social_media_handle", "email"),
            integers=("user_id",),
            required=("user_id",),
        ),
        SourceSpec(
            name="user_registration",
            columns=("user_registration_id", "user_id", "username", "email", "first_name", "last_name"),
            integers=("user_registration_id", "user_id"),
            required=("user_registration_id", "user_id"),
        ),
        SourceSpec(
            name="user_plan",
            columns=("user_registration_id", "payment_detail_id", "plan_id", "start_date", "end_date"),
            integers=("user_registration_id", "payment_detail_id", "plan_id"),
            required=("user_registration_id", "payment_detail_id", "plan_id", "start_date", "end_date"),
        ),
        SourceSpec(
            name="user_payment_detail",
            columns=("payment_detail_id", "payment_method_code", "payment_method_value", "payment_method_expiry"),
            integers=("payment_detail_id",),
            required=("payment_detail_id", "payment_method_expiry"),
        ),
        SourceSpec(
            name="user_play_session",
            columns=("play_session_id", "user_id", "start_datetime", "end_datetime",
                     "channel_code", "status_code", "total_score", "extracted_at"),
            integers=("play_session_id", "user_id", "total_score"),
            timestamps=("extracted_at",),
            required=("play_session_id", "user_id", "start_datetime", "end_datetime",
                      "channel_code", "status_code"),
        ),
        SourceSpec(
            name="plan_catalog",
            columns=("plan_id", "payment_frequency_code", "cost_amount"),
            integers=("plan_id",),
            money=("cost_amount",),
            # Canonical frequency column of the plan table and its aliases, in priority order.
            canonical="payment_frequency_code",
            aliases=("payment_frequency", "payment_freq_code", "frequency_code"),
            required=("plan_id", "payment_frequency_code", "cost_amount"),
        ),
        SourceSpec(
            name="plan_payment_frequency",
            columns=("payment_frequency_code", "english_description", "french_description"),
            canonical="payment_frequency_code",
            aliases=("frequency_code", "payment_frequency"),
            required=("payment_frequency_code",),
        ),
        SourceSpec(
            name="channel_code",
            columns=("channel_code", "english_description", "french_description"),
            canonical="channel_code",
            aliases=("play_session_channel_code", "code"),
            required=("channel_code",),
        ),
        SourceSpec(
            name="status_code",
            columns=("status_code", "english_description", "french_description"),
            canonical="status_code",
            aliases=("play_session_status_code", "code"),
            required=("status_code",),
        ),
    )
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SPECS)
