"""Sources and sinks: tables, saved pages, staging CSV and tab-separated exports."""
