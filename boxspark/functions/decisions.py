"""SQL expression builders that convert model scores to predictions and labels."""

from boxspark.columns import LEVELS

# Names and chart colours of the four player profiles, indexed by cluster id.
PROFILES = (
    ("INTERIORES DEFENSIVAS", "blue"),
    ("ANOTADORAS BASE", "red"),
    ("EXTERIORES DE ROTACION", "green"),
    ("INTERIORES DOMINANTES", "purple"),
)
UNKNOWN_PROFILE = ("Perfil desconocido", "gray")


def argmin(values: str) -> str:
    """Return the zero-based index of the first occurrence of the minimum."""
    return f"int(array_position({values}, array_min({values}))) - 1"


def argmax(values: str) -> str:
    """Return the zero-based index of the first occurrence of the maximum."""
    return f"int(array_position({values}, array_max({values}))) - 1"


def softmax_probability(scores: str, score: str) -> str:
    """Compute the softmax probability of ``score``, subtracting the maximum to avoid overflow."""
    denominator = (
        f"aggregate({scores}, 0D, (total, s) -> total + exp(s - array_max({scores})))"
    )
    return f"exp({score} - array_max({scores})) / {denominator}"


def level_name(code: str) -> str:
    """Look up the level name for ``code``, falling back to the code as a string."""
    return f"coalesce(get(array{LEVELS}, {code}), string({code}))"


def profile_name(cluster: str) -> str:
    return _get_profile_field(cluster, 0)


def profile_colour(cluster: str) -> str:
    return _get_profile_field(cluster, 1)


def cluster_label(cluster: str) -> str:
    """Return a generic label for a newly fitted cluster that has no profile name yet."""
    return f"'Cluster ' || string({cluster})"


def _get_profile_field(cluster: str, field_index: int) -> str:
    values = tuple(profile[field_index] for profile in PROFILES)
    return f"coalesce(get(array{values}, {cluster}), '{UNKNOWN_PROFILE[field_index]}')"
