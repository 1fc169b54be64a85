"""Sources and sinks: reading raw and stored layers, writing them back."""
