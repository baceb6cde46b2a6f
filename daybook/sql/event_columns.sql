-- The columns of a conformed event, in table order.
id, created_at, device_id, ip_address, user_id, uuid, event_type, platform, device_type, event_source,
ep_questiontype, ep_session_id, ep_screen, ep_from_background, ep_label, user_email,
meta_browser_user_agent, meta_page_origin, meta_page_path, meta_page_title, meta_page_url, meta_page_search
