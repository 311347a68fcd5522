"""The school data model: table schemas, cleaning rules and relationships."""
