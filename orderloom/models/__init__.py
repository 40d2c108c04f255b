"""Models trained on the order tables: demand, cancellations, segments and recommendations."""
