"""A PySpark pipeline that turns CSV sales drops into audited tables, tagged products and revenue marts."""
