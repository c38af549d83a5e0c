"""Jobs that compose operators into the bronze -> silver -> quality -> gold flow."""
