"""Column-level rules shared by the jobs."""

from userloom.functions.rules import (
    DEFAULT_EMAIL,
    DEFAULT_NAME,
    EXCLUDED_DOMAIN,
    default_blank_name,
    default_invalid_email,
    email_domain,
    email_invalid_reason,
    is_valid_email,
    keyed_age,
    normalize_email,
    nullify_invalid_age,
    random_age,
    simple_lower,
    strip_blank,
    synthesize_age,
)
