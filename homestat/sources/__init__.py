"""Inputs and outputs: the drop-folder manifest, extract scans, rates, districts, sinks."""
