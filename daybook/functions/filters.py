"""SQL predicates that select events for user, device and app session timelines.

An empty user ID is valid; an empty device ID is treated as missing.
"""

HAS_USER_AND_TIME = "user_id IS NOT NULL AND created_at IS NOT NULL"
HAS_DEVICE_AND_TIME = "device_id != '' AND created_at IS NOT NULL"
HAS_APP_SESSION_AND_TIME = "ep_session_id IS NOT NULL AND created_at IS NOT NULL"
