"""Rules, JSON Schemas and upgrade mappings for the named queries. Copy them to use as templates."""

from importlib.resources import files


def read(name: str) -> str:
    return files(__name__).joinpath(name).read_text()


def load_event_schemas() -> dict[str, str]:
    """Return the JSON Schema for each event version."""
    schema_files = sorted(
        files(__name__).joinpath("schemas").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".json"): file.read_text() for file in schema_files}
