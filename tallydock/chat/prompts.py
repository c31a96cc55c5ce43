"""The system message and prompt templates for model requests."""

from __future__ import annotations

PLACEHOLDER = "{description}"

SYSTEM_MESSAGE = "You are a merchandiser who organises a distributor's product catalog."
TAG_TEMPLATE = "Product description: {description}\nList concise category tags for its themes, attributes and uses, as one string."
SYNONYM_TEMPLATE = "Product tag: {description}\nReply with the usual catalog term for exactly this, and nothing else."


def split_template(template: str) -> tuple[str, str]:
    """Return the text before and after the placeholder. The rest of the template is treated as literal text."""
    before, *rest = template.split(PLACEHOLDER)
    if len(rest) != 1:
        raise ValueError(f"a template must hold {PLACEHOLDER} exactly once")
    return before, rest[0]
