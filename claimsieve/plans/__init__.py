"""Jobs that apply operators to the inputs and persist the results."""
