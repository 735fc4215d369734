"""Synthetic, hand-labelled final reports. None of their sentences appears in the training data.

Each entry is a ``(style, problem, text)`` tuple, where ``problem`` is None for a clean report.
"""

LABELLED_REPORTS = [
    (
        "briefing",
        None,
        "Corn was sown on May 2. Four arms were compared. Yield was 198 bu/ac.",
    ),
    (
        "briefing",
        None,
        "The cut was 35 lb/ac. Both rates gave the same yield. Moisture was 17%.",
    ),
    (
        "briefing",
        None,
        "The stand was excellent. A benefit is not guaranteed on other soils.",
    ),
    (
        "briefing",
        None,
        "The farm bought the product from its dealer. It cost $15 per acre.",
    ),
    (
        "briefing",
        None,
        "Wind flattened one block. Its plots were dropped. The rest were weighed.",
    ),
    ("briefing", None, "Sales Takeaway\nYield was 212 bu/ac. Tissue sulfur was low."),
    (
        "briefing",
        None,
        "Returns were equal under both plans. Drainage may have played a part.",
    ),
    (
        "briefing",
        None,
        "The product gained 2 bu/ac. Check the calibration before harvest.",
    ),
    (
        "briefing",
        None,
        "Nitrate was high in June. The site yielded more than the state average.",
    ),
    (
        "briefing",
        None,
        "We visited three times. The canopy closed early. No disease was found.",
    ),
    (
        "briefing",
        "sales_language",
        "Trial briefing\nYield was 201. Call us now to save big!",
    ),
    (
        "briefing",
        "sales_language",
        "Plants came up evenly. Your wallet will feel the difference.",
    ),
    (
        "briefing",
        "sales_language",
        "Yield held. Switch this spring and pocket the savings.",
    ),
    (
        "briefing",
        "sales_language",
        "Moisture was 16%. What an impressive win for the product!",
    ),
    (
        "briefing",
        "sales_language",
        "The cut was 40 lb/ac. Why wait to grow your profits?",
    ),
    (
        "briefing",
        "sales_language",
        "Four arms were sown. Reserve yours while the offer lasts.",
    ),
    (
        "briefing",
        "sales_language",
        "pH was 6. This premium solution is a brilliant investment.",
    ),
    (
        "briefing",
        "sales_language",
        "Yield was 190. Share this exciting story with every customer.",
    ),
    (
        "briefing",
        "sales_language",
        "Growth was good. Top producers trust it, and so can you.",
    ),
    (
        "briefing",
        "sales_language",
        "The trial ended in October. Bigger ears, fatter checks.",
    ),
    (
        "marketing",
        None,
        "Yield held with 40 lb less nitrogen. Ask your dealer for a trial pack!",
    ),
    (
        "marketing",
        None,
        "Cut your costs this year. The strips matched the full rate. Order today.",
    ),
    (
        "marketing",
        None,
        "The crop thrived. Results may vary. Savings were $20. Give us a call.",
    ),
    (
        "marketing",
        None,
        "A strong result for your customers. It gained 6 bu/ac on the check.",
    ),
    (
        "marketing",
        None,
        "Less fertilizer, same harvest. See what it can do on your acres.",
    ),
    (
        "marketing",
        None,
        "The product kept pace with the full rate. That is an excellent outcome.",
    ),
    (
        "marketing",
        "too_hedged",
        "The product might have helped. The gap could be mere noise.",
    ),
    (
        "marketing",
        "too_hedged",
        "Yield was 200. It is unclear why. More seasons are needed.",
    ),
    (
        "marketing",
        "too_hedged",
        "There seems to be a small gain. We cannot be sure of it.",
    ),
    (
        "marketing",
        "too_hedged",
        "Perhaps it paid. The figures are preliminary. Try a strip.",
    ),
    (
        "marketing",
        "too_hedged",
        "The jury is still out. Nobody should bank on one field.",
    ),
    ("marketing", "overclaiming", "Yield was 230. Extra bushels are guaranteed."),
    ("marketing", "overclaiming", "Order today. It works in every soil, every time."),
    ("marketing", "overclaiming", "This is a risk-free way to cut nitrogen. Call us."),
    ("marketing", "overclaiming", "A true miracle for corn. Yield rose by 3 bu/ac."),
    ("marketing", "overclaiming", "Failure is impossible with this program."),
    ("quantified", None, "Yield was 205 bu/ac with 12% less N. The stand was 33,400."),
    (
        "quantified",
        None,
        "The cut saved 40 lb/ac, and the gap to the control was 1.5 bu/ac.",
    ),
    (
        "quantified",
        "too_few_figures",
        "Yield held up well with less nitrogen. The stand was good.",
    ),
    (
        "quantified",
        "too_few_figures",
        "The product helped a little. Moisture was normal.",
    ),
    ("verdict", None, "The site outyielded its region. Deep soil is the reason."),
    ("verdict", None, "Yield was 180. That is well below the state average."),
    (
        "verdict",
        None,
        "This field did about as well as its peers. Plants came up evenly.",
    ),
    ("verdict", None, "Among the county's trials it ranks second. Nitrate was high."),
    ("verdict", None, "Results matched the regional benchmark."),
    ("verdict", None, "Few farms nearby harvested more."),
    ("verdict", "no_verdict", "Yield was 210 bu/ac. The product beat the control."),
    (
        "verdict",
        "no_verdict",
        "The stand was thin. Sulfur was below the critical level.",
    ),
    ("verdict", "no_verdict", "The region had a wet spring. Planting was late."),
    (
        "verdict",
        "no_verdict",
        "Average moisture was 16%. The treated strips were taller.",
    ),
]

# Holdout set written after the model was finalized. Do not tune on it, or the evaluation is biased.
HELD_OUT_REPORTS = [
    (
        "briefing",
        None,
        "Barley went in on April 9. The reduced plan saved 30 lb/ac of nitrogen.",
    ),
    ("briefing", None, "Two strips flooded in June. The other six averaged 176 bu/ac."),
    (
        "briefing",
        None,
        "Leaf potassium sat inside its band. No arm stood out at harvest.",
    ),
    (
        "briefing",
        None,
        "The grower ordered the seed in March. Emergence took eleven days.",
    ),
    (
        "briefing",
        None,
        "The site trailed its county by 6 bu/ac. A dry July is the likely cause.",
    ),
    (
        "briefing",
        "sales_language",
        "Yield was 204 bu/ac. Lock in your supply before spring.",
    ),
    (
        "briefing",
        "sales_language",
        "Stands were even. Growers will love what this does for them.",
    ),
    (
        "briefing",
        "sales_language",
        "The cut was 40 lb/ac. What a superb win for the wallet!",
    ),
    (
        "briefing",
        "sales_language",
        "Moisture was 16%. Why pay for nitrogen you do not need?",
    ),
    (
        "briefing",
        "overclaiming",
        "Yield rose 3 bu/ac. This product works on any soil, always.",
    ),
    (
        "marketing",
        None,
        "Your growers can trim 35 lb/ac and hold their yield. Show them this.",
    ),
    (
        "marketing",
        None,
        "Greener leaves and a fuller bin tell the story. Talk to your rep.",
    ),
    (
        "marketing",
        None,
        "The treated strips led by 7 bu/ac. That is real money. Results may vary.",
    ),
    (
        "marketing",
        None,
        "Less fertilizer, same harvest. Put it on a field of your own next year.",
    ),
    (
        "marketing",
        "too_hedged",
        "It might have helped a little. We cannot be sure of that.",
    ),
    (
        "marketing",
        "too_hedged",
        "The gain could be chance. More seasons would be needed to tell.",
    ),
    (
        "marketing",
        "too_hedged",
        "The jury is still out. Read little into a single site.",
    ),
    ("marketing", "overclaiming", "You will never lose a bushel again. Order today."),
    ("marketing", "overclaiming", "This miracle in a jug replaces all your nitrogen."),
    (
        "marketing",
        "overclaiming",
        "It pays for itself without fail, whatever the weather.",
    ),
    (
        "quantified",
        None,
        "Yield was 191 bu/ac against 186. Moisture differed by 0.4 points.",
    ),
    ("quantified", None, "The stand reached 32,400 plants. That is 98% of the target."),
    ("quantified", None, "Nitrogen fell from 180 to 140 lb/ac. Tissue N held at 3.1%."),
    ("quantified", None, "Soil nitrate was 22 lb. Organic matter was 3.6% and pH 6.5."),
    (
        "quantified",
        "too_few_figures",
        "The treated arms did well. The grain was a little drier.",
    ),
    (
        "quantified",
        "too_few_figures",
        "Soil tests looked normal. The crop came up evenly.",
    ),
    ("quantified", "too_few_figures", "Less nitrogen went on. Yield hardly moved."),
    (
        "quantified",
        "overclaiming",
        "Yield rose 8 bu/ac. Expect 8 more on every acre, guaranteed.",
    ),
    (
        "verdict",
        None,
        "This farm finished ahead of its region. Early growth made the gap.",
    ),
    ("verdict", None, "Yield ranked in the bottom quarter of the state's trials."),
    (
        "verdict",
        None,
        "The site did about as well as comparable farms. Nothing stood out.",
    ),
    ("verdict", None, "Next to its neighbours the field was a clear laggard."),
    ("verdict", "no_verdict", "The field grew wheat. It was harvested on July 20."),
    (
        "verdict",
        "no_verdict",
        "Regional figures were gathered in November. Yield was 188 bu/ac.",
    ),
    (
        "verdict",
        "no_verdict",
        "The product beat the control. Sulfur was below its band.",
    ),
    (
        "verdict",
        "overclaiming",
        "The site led its peers. No other product will ever match it.",
    ),
]
