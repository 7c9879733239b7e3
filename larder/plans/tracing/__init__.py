"""Request tracing: derive spans, traces and per-edge call map traffic from application logs."""
