"""DataFrame -> DataFrame steps: normalising, rule matching, labelling, reports and statistics."""
