"""Writers of the monitoring outputs: the findings table and the payload document."""
