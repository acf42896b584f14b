"""The shop migration: target schemas, table mappings, the whole-database job and audits."""
