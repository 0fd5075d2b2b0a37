"""Sources and sinks: raw exports, CSV staging, warehouse tables and the click topic."""
