"""Sources and sinks: raw tables, CSV exports, dated landing, stored tables and views."""
