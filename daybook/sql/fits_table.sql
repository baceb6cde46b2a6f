-- Whether the event table takes an event.
(id IS NOT NULL AND NOT {{has_long_text}})
