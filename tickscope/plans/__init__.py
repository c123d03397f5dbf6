"""Jobs: the operators wired to tables, as a data team schedules them."""
