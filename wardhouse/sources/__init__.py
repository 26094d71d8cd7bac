"""Sources and sinks: raw extracts, raw CSV delivery lines and the dated warehouse tables."""
