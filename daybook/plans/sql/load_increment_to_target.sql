{{target_after_increment}}
