"""Validate job settings so that a misconfigured job fails before reading any data."""


class SettingError(ValueError):
    """Raised when a job setting is missing or invalid."""


def require_settings(**settings: object) -> None:
    """Raise :class:`SettingError` listing every setting that is missing or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise SettingError(f"missing required setting: {', '.join(missing)}")


def require_positive(**settings: float) -> None:
    """Raise :class:`SettingError` for the first setting that is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise SettingError(f"{name} must be positive, not {value}")


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise :class:`SettingError` unless the setting is one of ``choices``."""
    if value not in choices:
        raise SettingError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
