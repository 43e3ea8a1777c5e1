"""Writers: cleaned tables, reports, findings and keyed tables kept as change sets."""
