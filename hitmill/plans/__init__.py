"""End-to-end jobs as DataFrame transformations: imports, audits, table maintenance and reports."""
